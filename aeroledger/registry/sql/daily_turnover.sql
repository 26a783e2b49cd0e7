-- Each snapshot matched with the one before it.
WITH records AS ${registry/snapshot_contents}, dates AS (
    SELECT download_date, lag(download_date) OVER (ORDER BY download_date) AS previous_date
    FROM (SELECT DISTINCT download_date FROM records)
), carried AS (
    SELECT dates.download_date, registration_number, cells, content
    FROM dates JOIN records ON records.download_date = dates.previous_date
)
SELECT download_date, previous_date, count(now.cells) AS total,
    count(*) FILTER (carried.cells IS NULL) AS added,
    count(*) FILTER (now.cells IS NULL) AS removed,
    count(*) FILTER (now.content != carried.content) AS changed,
    count(*) FILTER (now.content = carried.content AND now.cells != carried.cells) AS respelled,
    count(*) FILTER (now.cells = carried.cells) AS unchanged
FROM records now FULL JOIN carried USING (download_date, registration_number) JOIN dates USING (download_date)
GROUP BY download_date, previous_date
