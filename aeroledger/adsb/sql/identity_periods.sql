-- Runs of a code's observed days with the same first registration of the day.
WITH daily AS (
    SELECT icao, day, registration FROM ${adsb/heard_registrations}
    QUALIFY row_number() OVER (PARTITION BY icao, day ORDER BY event_time, registration) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY icao ORDER BY day)
        - row_number() OVER (PARTITION BY icao, registration ORDER BY day) AS island
    FROM daily
)
SELECT icao, min(day) AS first_day, max(day) AS last_day, registration, count(*) AS days_seen,
    lag(registration) OVER (PARTITION BY icao ORDER BY min(day)) AS previous_registration
FROM islands
GROUP BY icao, registration, island
