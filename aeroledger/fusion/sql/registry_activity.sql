-- The latest snapshot's records per model, and the days on which their codes were heard in flight.
WITH records AS (
    SELECT DISTINCT registration_number, coalesce(aircraft.manufacturer, '') AS manufacturer,
        coalesce(aircraft.model, '') AS model, (
            SELECT count(DISTINCT make_timestamp(epoch_us(event_time))::DATE) FROM positions
            WHERE NOT on_ground AND lower(icao) = lower(transponder_code_hex)
        ) AS days
    FROM registry_snapshots
    WHERE download_date = (SELECT max(download_date) FROM registry_snapshots)
)
SELECT manufacturer, model, count(*) AS registered, count(*) FILTER (days > 0) AS active,
    count(*) FILTER (days = 0) AS dormant, sum(days)::BIGINT AS active_days, active / registered AS active_share
FROM records
GROUP BY manufacturer, model
