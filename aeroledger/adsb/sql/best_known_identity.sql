-- The latest known value of each attribute of each code.
SELECT icao,
    coalesce(last(r ORDER BY event_time, r) FILTER (r != ''), '') AS r,
    coalesce(last(t ORDER BY event_time, t) FILTER (t != ''), '') AS t,
    coalesce(last(db_flags ORDER BY event_time, db_flags) FILTER (db_flags != ''), '') AS db_flags,
    coalesce(last(own_op ORDER BY event_time, own_op) FILTER (own_op != ''), '') AS own_op,
    coalesce(last(build_year ORDER BY event_time, build_year) FILTER (build_year NOT IN ('', '0')), '') AS build_year,
    coalesce(last(descr ORDER BY event_time, descr) FILTER (descr != ''), '') AS descr,
    coalesce(last(aircraft_category ORDER BY event_time, aircraft_category) FILTER (aircraft_category != ''), '')
        AS aircraft_category,
    min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_seen
FROM ${adsb/timed_release_rows}
WHERE day IS NOT NULL AND icao != ''
GROUP BY icao
