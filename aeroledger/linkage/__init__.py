"""Entity resolution for related records that share no single join key."""
