-- The first row of each distinct content, with the published rows lined up before those of the snapshots.
WITH lined_up AS (
    SELECT row_pos, download_date, coalesce(COLUMNS(* EXCLUDE (row_pos, download_date)), '') FROM registry_published
    UNION ALL BY NAME
    SELECT * EXCLUDE (expiration_date) FROM ${registry/flat_snapshots}
)
SELECT * EXCLUDE (row_pos, cells), row_pos IS NULL AS is_new
FROM (SELECT *, list_value(*COLUMNS(* EXCLUDE (row_pos, download_date))) AS cells FROM lined_up)
QUALIFY row_number() OVER (
    PARTITION BY ${registry/canonical_cells} ORDER BY row_pos NULLS LAST, download_date, registration_number
) = 1
