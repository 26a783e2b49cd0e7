-- Breaches of the catalog schema, wrong counts and repeated registrations.
WITH checks AS (
    SELECT airline, '' AS prefix, unnest([
        {path: 'schema_version', rule: 'required', broken: schema_version IS NULL},
        ('generated_at', 'required', generated_at IS NULL),
        ('carrier.iata_code', 'required', carrier.iata_code IS NULL),
        ('carrier.name', 'required', carrier.name IS NULL),
        ('aircraft', 'required', aircraft IS NULL),
        ('schema_version', 'pattern', NOT regexp_full_match(schema_version, '\d+\.\d+\.\d+')),
        ('carrier.iata_code', 'pattern', NOT regexp_full_match(carrier.iata_code, '[A-Z0-9]{2}')),
        ('carrier.icao_code', 'pattern', NOT regexp_full_match(carrier.icao_code, '[A-Z]{3}')),
        ('aircraft_count', 'count', aircraft_count != coalesce(len(aircraft), 0))
    ]) AS c
    FROM fleet_catalogs
    UNION ALL
    SELECT airline, 'aircraft.' || entry_index || '.', unnest([
        {path: 'registration', rule: 'required', broken: entry.registration IS NULL},
        ('registration', 'repeated', entry.registration IS NOT NULL AND entry_index > first_index),
        ('status', 'enum', entry.status NOT IN ('active', 'stored', 'maintenance', 'retired')),
        ('connectivity.wifi', 'enum', entry.connectivity.wifi NOT IN ('none', 'low-speed', 'high-speed')),
        ('ife.type', 'enum', entry.ife.type NOT IN ('none', 'overhead', 'seatback', 'streaming', 'hybrid'))
    ])
    FROM (
        SELECT *, min(entry_index) OVER (PARTITION BY airline, entry.registration) AS first_index
        FROM ${fleet/catalog_entries}
    )
    UNION ALL
    SELECT airline, 'aircraft.' || entry_index || '.history.' || item_index || '.', unnest([
        {path: 'timestamp', rule: 'required', broken: item.timestamp IS NULL},
        ('property', 'required', item.property IS NULL),
        ('source', 'enum', item.source NOT IN ('flight_api', 'airline_api', 'manual', 'planespotters', 'community'))
    ])
    FROM ${fleet/history_items}
)
SELECT airline, prefix || c.path AS path, c.rule FROM checks WHERE c.broken
