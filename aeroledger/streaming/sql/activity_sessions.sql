-- Runs of an aircraft's positions in which neighbours are at most 30 minutes apart.
WITH marked AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY icao ORDER BY event_time) AS pause
    FROM ${adsb/in_day_positions}
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY icao ORDER BY event_time) AS session FROM marked
)
SELECT icao, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS points,
    count(*) FILTER (NOT on_ground) AS airborne_points, max(alt_baro) AS max_altitude
FROM numbered
GROUP BY icao, session
