-- The exact numbers of aircraft per day and trailing week, by type and in all.
WITH heard AS ${adsb/in_day_positions}, members AS (
    SELECT day, coalesce(t, '') AS type_code, false AS all_types, icao FROM heard
    UNION ALL
    SELECT day, '', true, icao FROM heard
)
SELECT day, type_code, all_types, count(*) AS row_count, count(DISTINCT icao) AS aircraft_day, (
    SELECT count(DISTINCT w.icao) FROM members w
    WHERE w.type_code = m.type_code AND w.all_types = m.all_types AND w.day BETWEEN m.day - 6 AND m.day
) AS aircraft_week
FROM members m
GROUP BY day, type_code, all_types
