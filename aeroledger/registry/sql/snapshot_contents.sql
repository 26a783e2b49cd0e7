-- Flat snapshot records with their text `cells` as a list, and that list's canonical `content`.
SELECT *, ${registry/canonical_cells} AS content
FROM (SELECT *, list_value(*COLUMNS(* EXCLUDE (download_date))) AS cells FROM ${registry/flat_snapshots})
