-- Stored entries with the short name of their type. Without the flag 'g', each edit changes one occurrence.
SELECT *, regexp_replace(
    coalesce(nullif(entry.aircraft_type.full_name, ''), 'Unknown')
        .regexp_replace('AIRBUS ', '')
        .regexp_replace('BOEING ', '')
        .regexp_replace(' \(WINGLETS\) PASSENGER/BBJ1', '')
        .regexp_replace(' \(WINGLETS\) PASSENGER/BBJ2', '')
        .regexp_replace(' \(WINGLETS\) PASSENGER/BBJ3', '')
        .regexp_replace('/200 ER', '-200ER')
        .regexp_replace('-200/200 ER', '-200ER'),
    '^[\s\pZ]+|[\s\pZ]+$', '', 'g'
) AS type_label
FROM ${fleet/catalog_entries}
