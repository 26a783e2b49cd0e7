-- Registrations heard under several codes on one day.
WITH heard AS (
    SELECT DISTINCT day, registration, lower(icao) AS code FROM ${adsb/heard_registrations}
), usual AS (
    SELECT registration, first(code ORDER BY days DESC, code) AS usual_code
    FROM (SELECT registration, code, count(*) AS days FROM heard GROUP BY ALL)
    GROUP BY registration
)
SELECT day, registration, list(code ORDER BY code) AS codes, count(*)::INTEGER AS code_count, usual_code
FROM heard JOIN usual USING (registration)
GROUP BY day, registration, usual_code
HAVING count(*) > 1
