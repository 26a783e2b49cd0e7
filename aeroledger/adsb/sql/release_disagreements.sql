-- Aircraft-days whose release rows differ in some attribute.
WITH cells AS (
    SELECT icao, day, file_path, unnest(range(7)) AS place,
        unnest(['r', 't', 'db_flags', 'own_op', 'build_year', 'descr', 'aircraft_category']) AS field,
        unnest([r, t, db_flags, own_op, build_year, descr, aircraft_category]) AS cell
    FROM ${adsb/timed_release_rows}
    WHERE day IS NOT NULL AND icao != ''
), disputed AS (
    SELECT icao, day, place, field, count(*) AS row_count, min(file_path) AS first_file, max(file_path) AS last_file
    FROM cells
    GROUP BY ALL
    HAVING count(DISTINCT coalesce(cell, '')) > 1
)
SELECT icao, day, row_count, first_file, last_file, string_agg(field, ',' ORDER BY place) AS fields
FROM disputed
GROUP BY ALL
