-- The cells that really differ from those of the registration's previous record.
WITH compared AS (
    SELECT registration_number, download_date, field, lag(download_date) OVER timeline AS previous_date,
        lag(new_value) OVER timeline AS old_value, new_value
    FROM (UNPIVOT ${registry/flat_snapshots}
        ON COLUMNS(* EXCLUDE (registration_number, download_date)) INTO NAME field VALUE new_value)
    WINDOW timeline AS (PARTITION BY registration_number, field ORDER BY download_date)
)
SELECT * EXCLUDE (cells) FROM (SELECT *, [old_value, new_value] AS cells FROM compared WHERE old_value != new_value)
WHERE list_unique(${registry/canonical_cells}) = 2
