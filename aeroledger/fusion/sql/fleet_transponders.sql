-- Each catalog entry with the code that its registration is heard under on most days.
WITH heard AS (
    SELECT registration AS key, lower(icao) AS heard_code, count(DISTINCT day) AS days, max(day) AS last_day
    FROM ${adsb/heard_registrations}
    GROUP BY ALL
)
SELECT airline, entry_index, entry.registration, entry.icao24, heard_code, coalesce(days, 0) AS days_heard,
    CASE WHEN heard_code IS NULL THEN 'unheard' WHEN coalesce(entry.icao24, '') = '' THEN 'filled'
        WHEN lower(entry.icao24) = heard_code THEN 'confirmed' ELSE 'conflict' END AS finding
FROM ${fleet/catalog_entries}
LEFT JOIN heard ON key = regexp_replace(upper(entry.registration), '[-\s\pZ]', '', 'g')
QUALIFY row_number() OVER (PARTITION BY airline, entry_index ORDER BY days DESC, last_day DESC, heard_code) = 1
