-- The published rows, followed by the aircraft-days after the last day that a file name mentions.
WITH history AS ${adsb/combined_release}, fresh AS (
    SELECT * REPLACE (date_trunc('millisecond', event_time) AS event_time) FROM ${adsb/airframe_days}
    WHERE coalesce(day > (SELECT max(release_end) FROM history), true)
), covered AS (
    SELECT release_start AS day FROM history UNION SELECT release_end FROM history UNION SELECT day FROM fresh
)
SELECT event_time, icao, r, t, db_flags, own_op, build_year, descr, aircraft_category, appended,
    (SELECT min(day) FROM covered) AS release_start, (SELECT max(day) FROM covered) AS release_end
FROM (SELECT *, false AS appended FROM history UNION ALL BY NAME SELECT *, true AS appended FROM fresh)
