-- The aircraft-days strictly between the first and the last export.
SELECT *, (SELECT min(export_date) + 1 FROM positions) AS range_start,
    (SELECT max(export_date) FROM positions) AS range_end
FROM ${adsb/airframe_days}
WHERE day > (SELECT min(export_date) FROM positions) AND day < (SELECT max(export_date) FROM positions)
