-- The codes with at least 1% of an export's rows.
SELECT * FROM (SELECT export_date, icao, count(*) AS estimated_rows FROM positions GROUP BY ALL)
JOIN (SELECT export_date, count(*) AS export_rows FROM positions GROUP BY ALL) USING (export_date)
WHERE estimated_rows * 100 >= export_rows
