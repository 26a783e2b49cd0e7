-- The winning identity of each aircraft on each day.
SELECT day, first_time AS event_time, icao, r, t, db_flags, own_op, build_year, descr, aircraft_category
FROM ${adsb/identity_candidates}
WHERE survivor_rank = 1
