-- Entries with high-speed wifi or with A365 in their type name.
SELECT airline, entry_index, entry.registration, entry.aircraft_type.full_name, entry.connectivity.wifi,
    entry.cabin.total_seats, coalesce(entry.connectivity.wifi = 'high-speed', false) AS wifi_match,
    coalesce(contains(entry.aircraft_type.full_name, 'A365'), false) AS type_match
FROM ${fleet/catalog_entries}
WHERE wifi_match OR type_match
