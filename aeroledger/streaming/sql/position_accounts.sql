-- What becomes of each export's rows when all of them arrive in time and the input ends.
SELECT export_date, count(*) AS received,
    count(*) FILTER (day < export_date) AS before_day,
    count(*) FILTER (day > export_date) AS after_day,
    count(*) FILTER (day IS NULL) AS unusable,
    count(*) FILTER (day = export_date) AS released,
    0::BIGINT AS too_late, 0::BIGINT AS waiting
FROM (SELECT export_date, if(icao IS NULL, NULL, make_timestamp(epoch_us(event_time))::DATE) AS day FROM positions)
GROUP BY export_date
