"""Parse free-form community contributions into validated, attributed records with an evolving tag schema."""
