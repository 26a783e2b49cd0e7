-- Per download date: the published rows that come after a row of a later date.
SELECT download_date, count(*) AS row_count, min(row_pos) AS first_pos, max(row_pos) AS last_pos,
    count(*) FILTER (download_date < latest) AS late_rows, bool_and(download_date = latest) AS in_order
FROM (SELECT *, max(download_date) OVER (ORDER BY row_pos) AS latest FROM registry_published)
GROUP BY download_date
