-- Every identity of an aircraft-day, whether a fuller one covers it, and its rank among those that are not covered.
WITH identities AS (
    SELECT day, icao, coalesce(r, '') AS r, coalesce(t, '') AS t, coalesce(db_flags::VARCHAR, '') AS db_flags,
        coalesce(own_op, '') AS own_op, coalesce(build_year::VARCHAR, '') AS build_year, coalesce(descr, '') AS descr,
        coalesce(aircraft_category, '') AS aircraft_category, count(*) AS observations, min(event_time) AS first_time
    FROM ${adsb/in_day_positions}
    GROUP BY ALL
), flagged AS (
    SELECT a.*, (
        SELECT count(*) FROM identities b
        WHERE a.day = b.day AND a.icao = b.icao AND a.r IN ('', b.r) AND a.t IN ('', b.t)
            AND a.db_flags IN ('', b.db_flags) AND a.own_op IN ('', b.own_op) AND a.build_year IN ('', b.build_year)
            AND a.descr IN ('', b.descr) AND a.aircraft_category IN ('', b.aircraft_category)
    ) > 1 AS subsumed
    FROM identities a
)
SELECT *, CASE WHEN NOT subsumed THEN row_number() OVER (
    PARTITION BY day, icao, subsumed
    ORDER BY observations DESC, first_time, db_flags, own_op, build_year, descr, aircraft_category, r, t
)::INTEGER END AS survivor_rank
FROM flagged
