-- Take-offs, airborne time and distance per aircraft and day.
WITH fixes AS (
    SELECT DISTINCT day, icao, event_time, lat, lon, on_ground FROM ${adsb/in_day_positions}
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), steps AS (
    SELECT day, icao, on_ground, lag(on_ground) OVER track AS was_on_ground, ${adsb/step_length} AS km,
        (epoch_us(event_time) - lag(epoch_us(event_time)) OVER track) / 1e6 AS seconds
    FROM fixes
    WINDOW track AS (PARTITION BY day, icao ORDER BY event_time, lat, lon, on_ground)
)
SELECT day, icao, count(*) AS fixes, count(*) FILTER (seconds <= 1800 AND was_on_ground AND NOT on_ground) AS takeoffs,
    coalesce(sum(seconds) FILTER (seconds <= 1800 AND NOT (was_on_ground AND on_ground)), 0) AS airborne_seconds,
    coalesce(sum(km) FILTER (seconds <= 1800 AND NOT (was_on_ground AND on_ground)), 0) AS distance_km
FROM steps
GROUP BY day, icao
