-- When, where and under which registration each aircraft was last heard.
SELECT icao, min(event_time) AS first_time, max(event_time) AS last_time,
    last(lat ORDER BY event_time, lat, lon) FILTER (placed) AS lat,
    last(lon ORDER BY event_time, lat, lon) FILTER (placed) AS lon,
    last(r ORDER BY event_time, r) FILTER (r != '') AS r
FROM (SELECT *, lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AS placed FROM positions)
GROUP BY icao
