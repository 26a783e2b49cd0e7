-- One row per stored entry, with its position from 0.
SELECT airline, unnest(range(len(aircraft)))::INTEGER AS entry_index, unnest(aircraft) AS entry FROM fleet_catalogs
