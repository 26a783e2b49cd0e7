-- The last flight of each airline's own aircraft on each day.
WITH flights AS (
    SELECT airline, flight_date, page_number, unnest(range(len(operational_flights)))::INTEGER AS flight_index,
        unnest(operational_flights).flight_legs[1].aircraft AS aircraft
    FROM (SELECT DISTINCT ON (airline, flight_date, page_number) * FROM flight_pages)
)
SELECT airline, flight_date, registration, count(*) OVER same AS flights, page_number, flight_index,
    nullif(COLUMNS(* EXCLUDE (airline, flight_date, page_number, flight_index, registration, owner_airline_code)), '')
FROM (SELECT * EXCLUDE (aircraft), unnest(aircraft) FROM flights)
WHERE registration != '' AND owner_airline_code = airline
WINDOW same AS (PARTITION BY airline, flight_date, registration)
QUALIFY [page_number, flight_index] = max([page_number, flight_index]) OVER same
