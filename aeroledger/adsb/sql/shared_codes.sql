-- Aircraft-days with steps that no aircraft can fly.
WITH heard AS ${adsb/in_day_positions}, fixes AS (
    SELECT DISTINCT day, icao, event_time, lat, lon FROM heard
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), steps AS (
    SELECT day, icao, ${adsb/step_length} AS km,
        50 + 0.5 * (epoch_us(event_time) - lag(epoch_us(event_time)) OVER track) / 1e6 AS reach
    FROM fixes
    WINDOW track AS (PARTITION BY day, icao ORDER BY event_time, lat, lon)
), jumping AS (
    SELECT day, icao, count(*) AS fixes, count(*) FILTER (km > reach) AS jumps,
        max(km) FILTER (km > reach) AS longest_km
    FROM steps
    GROUP BY day, icao
)
SELECT *, jumps > 2 AND registrations > 1 AS likely_shared
FROM jumping
JOIN (SELECT day, icao, count(DISTINCT nullif(r, '')) AS registrations FROM heard GROUP BY ALL) USING (day, icao)
WHERE jumps > 0
