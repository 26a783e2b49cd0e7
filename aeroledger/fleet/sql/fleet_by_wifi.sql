-- Entries per wifi tier, for each airline and for all.
WITH counts AS (
    SELECT coalesce(airline, 'Combined') AS airline, grouping(airline) = 1 AS combined, count(entry_index) AS total,
        count(entry_index) FILTER (coalesce(entry.connectivity.wifi, '') IN ('', 'none')) AS no_wifi,
        count(*) FILTER (entry.connectivity.wifi = 'low-speed') AS low_speed,
        count(*) FILTER (entry.connectivity.wifi = 'high-speed') AS high_speed, low_speed + high_speed AS any_wifi
    FROM fleet_catalogs LEFT JOIN ${fleet/catalog_entries} USING (airline)
    GROUP BY ROLLUP (airline)
)
SELECT *, if(total = 0, 0, floor(COLUMNS('.*(?:wifi|speed)') / total * 100 + 0.5))::INTEGER AS "\0_pct" FROM counts
