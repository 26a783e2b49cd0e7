-- Each sighting compared with the last stored entry of its registration.
WITH matched AS (
    SELECT s.airline, flight_date, registration, e.entry_index, entry.tracking.last_seen AS last_seen, list_filter([
        if(wifi IS DISTINCT FROM entry.connectivity.wifi, 'connectivity.wifi', NULL),
        if(wifi_provider IS DISTINCT FROM entry.connectivity.wifi_provider, 'connectivity.wifi_provider', NULL),
        if(physical_configuration IS DISTINCT FROM entry.cabin.physical_configuration,
            'cabin.physical_configuration', NULL),
        if(sub_fleet_code IS DISTINCT FROM entry.operator.sub_fleet_code, 'operator.sub_fleet_code', NULL)
    ], lambda property: property IS NOT NULL) AS differing
    FROM ${fleet/sighting_records} s
    LEFT JOIN ${fleet/catalog_entries} e ON e.airline = s.airline AND entry.registration = s.registration
    QUALIFY row_number() OVER (PARTITION BY s.airline, flight_date, registration ORDER BY entry_index DESC) = 1
)
SELECT airline, flight_date, registration,
    CASE WHEN entry_index IS NULL THEN 'new' WHEN flight_date <= last_seen THEN 'ignored'
        WHEN len(differing) > 0 THEN 'updated' ELSE 'seen' END AS outcome,
    if(outcome = 'updated', differing, []) AS changed_properties
FROM matched
