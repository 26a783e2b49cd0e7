-- The two dates in the name of each dated release.
SELECT * FROM (
    SELECT file_path, try_cast(dates.first_day AS DATE) AS first_day, try_cast(dates.last_day AS DATE) AS last_day
    FROM (
        SELECT DISTINCT file_path, regexp_extract(
            file_path, '(?:^|/)adsb_(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)\.csv(?:\.gz)?$', ['first_day', 'last_day']
        ) AS dates
        FROM airframe_releases
    )
)
WHERE first_day IS NOT NULL AND last_day IS NOT NULL
