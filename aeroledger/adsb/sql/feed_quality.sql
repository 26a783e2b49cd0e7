-- A profile of each export.
SELECT export_date, count(*) AS row_count,
    count(*) FILTER (make_timestamp(epoch_us(event_time))::DATE < export_date) AS early_rows,
    count(*) FILTER (make_timestamp(epoch_us(event_time))::DATE > export_date) AS spilled_rows,
    count(*) - count(DISTINCT (icao, event_time)) AS repeated_rows,
    count(*) FILTER (lat IS NULL OR lon IS NULL) AS unplaced_rows,
    count(DISTINCT icao) AS aircraft,
    count(DISTINCT icao) - count(DISTINCT icao) FILTER (r != '') AS without_registration,
    count(DISTINCT icao) - count(DISTINCT icao) FILTER (aircraft_category != '') AS without_category
FROM positions
GROUP BY export_date
