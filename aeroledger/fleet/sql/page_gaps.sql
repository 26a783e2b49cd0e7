-- The announced pages of each airline's day that were not saved.
WITH crawls AS (
    SELECT airline, flight_date, greatest(max(total_pages), 1) AS expected_pages, list(page_number) AS saved,
        coalesce(sum(len(operational_flights)), 0)::BIGINT AS flights
    FROM (SELECT DISTINCT ON (airline, flight_date, page_number) * FROM flight_pages)
    GROUP BY airline, flight_date
)
SELECT airline, flight_date, expected_pages, len(saved)::INTEGER AS saved_pages, len(lost)::INTEGER AS missing_pages,
    lost[1]::INTEGER AS first_missing, flights, len(lost) = 0 AS complete
FROM (SELECT *, [page FOR page IN range(expected_pages) IF NOT list_contains(saved, page)] AS lost FROM crawls)
