-- The codes that each export has trace files for.
SELECT export_date, code, count(*) AS files, max(file_path) AS chosen_path,
    count(*) OVER (PARTITION BY export_date) AS day_codes
FROM (SELECT *, regexp_extract(file_path, '(?:^|/)trace_full_([^/]+)\.json$', 1) AS code FROM trace_docs)
WHERE code != ''
GROUP BY export_date, code
