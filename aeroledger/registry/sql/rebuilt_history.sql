-- The earliest snapshot record of each distinct content.
SELECT * EXCLUDE (cells, content) FROM ${registry/snapshot_contents}
QUALIFY row_number() OVER (PARTITION BY content ORDER BY download_date, registration_number) = 1
