-- All release rows, with the range of days that the file names cover.
WITH ranges AS ${adsb/release_ranges}
SELECT file_path, line_no, event_time, coalesce(icao, '') AS icao, coalesce(r, '') AS r, coalesce(t, '') AS t,
    coalesce(db_flags, '') AS db_flags, coalesce(own_op, '') AS own_op, coalesce(build_year, '') AS build_year,
    coalesce(descr, '') AS descr, coalesce(aircraft_category, '') AS aircraft_category,
    (SELECT min(least(first_day, last_day)) FROM ranges) AS release_start,
    (SELECT max(greatest(first_day, last_day)) FROM ranges) AS release_end
FROM ${adsb/timed_release_rows}
