-- Runs of consecutive snapshots in which a registration has the same content.
WITH records AS (
    SELECT *, dense_rank() OVER (ORDER BY download_date)
        - row_number() OVER (PARTITION BY registration_number, content ORDER BY download_date) AS island
    FROM ${registry/snapshot_contents}
), periods AS (
    SELECT registration_number, min(download_date) AS valid_from, max(download_date) AS last_date,
        arg_min(airframe_id, download_date) AS airframe_id, arg_min(registrant_name, download_date) AS registrant_name,
        arg_min(status, download_date) AS status, count(*) AS snapshots
    FROM records
    GROUP BY registration_number, content, island
)
SELECT registration_number, valid_from,
    (SELECT min(download_date) FROM registry_snapshots WHERE download_date > last_date) AS valid_to,
    row_number() OVER (PARTITION BY registration_number ORDER BY valid_from)::INTEGER AS version,
    snapshots, airframe_id, registrant_name, status
FROM periods
