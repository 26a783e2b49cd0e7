-- Each release row with the latest published record of its code that is not dated after the row's day.
SELECT file_path, line_no, day, icao, row_pos, registration_number, airframe_id, registrant_name,
    CASE
        WHEN row_pos IS NULL THEN 'unregistered'
        WHEN coalesce(r, '') = '' THEN 'unreported'
        WHEN regexp_replace(upper(r), '[-\s\pZ]', '', 'g')
            = regexp_replace(upper(registration_number), '[-\s\pZ]', '', 'g') THEN 'same'
        ELSE 'different'
    END AS agreement
FROM ${adsb/timed_release_rows}
LEFT JOIN registry_published ON lower(transponder_code_hex) = lower(icao) AND download_date <= day
WHERE day IS NOT NULL AND icao != ''
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY download_date DESC, row_pos DESC) = 1
