-- For each day that the releases span: the files that claim it and the files and rows that hold it.
WITH ranges AS ${adsb/release_ranges}, calendar AS (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INTEGER AS day
    FROM (
        SELECT min(least(first_day, last_day)) AS first_day, max(greatest(first_day, last_day)) AS last_day FROM ranges
    )
)
SELECT day, (SELECT count(*) FROM ranges WHERE day BETWEEN first_day AND last_day) AS files_claiming,
    count(DISTINCT file_path) AS files_holding, count(file_path) AS row_count,
    count(DISTINCT nullif(icao, '')) AS aircraft,
    CASE count(DISTINCT file_path) WHEN 0 THEN 'gap' WHEN 1 THEN 'ok' ELSE 'overlap' END AS coverage
FROM calendar LEFT JOIN ${adsb/timed_release_rows} USING (day)
GROUP BY day
