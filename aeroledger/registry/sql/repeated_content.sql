-- For each published row: where its content first stands, and how many rows have it.
SELECT row_pos, min(row_pos) OVER same AS first_pos, count(*) OVER same AS copies
FROM (SELECT row_pos, list_value(*COLUMNS(* EXCLUDE (row_pos, download_date))) AS cells FROM registry_published)
WINDOW same AS (PARTITION BY ${registry/canonical_cells})
