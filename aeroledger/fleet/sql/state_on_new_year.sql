-- The tracked properties of each entry at the end of 2026-01-01.
WITH undone AS (
    SELECT airline, entry_index, list(item ORDER BY day, item_index) AS items
    FROM ${fleet/history_items}
    WHERE day > DATE '2026-01-01' AND item.property IN (
        'connectivity.wifi', 'connectivity.wifi_provider', 'cabin.physical_configuration', 'operator.sub_fleet_code'
    )
    GROUP BY airline, entry_index
)
SELECT airline, entry_index, entry.registration,
    list_append([i.old_value FOR i IN items IF i.property = 'connectivity.wifi'], entry.connectivity.wifi)[1] AS wifi,
    list_append([i.old_value FOR i IN items IF i.property = 'connectivity.wifi_provider'],
        entry.connectivity.wifi_provider)[1] AS wifi_provider,
    list_append([i.old_value FOR i IN items IF i.property = 'cabin.physical_configuration'],
        entry.cabin.physical_configuration)[1] AS physical_configuration,
    list_append([i.old_value FOR i IN items IF i.property = 'operator.sub_fleet_code'],
        entry.operator.sub_fleet_code)[1] AS sub_fleet_code,
    coalesce(len(items), 0)::INTEGER AS changes_undone
FROM ${fleet/catalog_entries} LEFT JOIN undone USING (airline, entry_index)
WHERE coalesce(entry.tracking.first_seen <= DATE '2026-01-01', true)
