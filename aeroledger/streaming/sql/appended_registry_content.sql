-- The content of the snapshots that the published history has never held.
SELECT * EXCLUDE (is_new) FROM ${registry/merged_history} WHERE is_new
