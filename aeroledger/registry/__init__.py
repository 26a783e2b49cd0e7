"""Civil registry data: daily snapshots, the history of distinct record versions, and the changes between them."""
