-- Each airline's entries per type, and their total.
WITH lines AS (
    SELECT airline, type_label, count(*) AS aircraft, false AS is_total, min(entry_index) AS first_index
    FROM ${fleet/labelled_entries}
    GROUP BY airline, type_label
    UNION ALL
    SELECT airline, 'Total', coalesce(len(aircraft), 0), true, 0 FROM fleet_catalogs
)
SELECT airline,
    row_number() OVER (PARTITION BY airline ORDER BY is_total, aircraft DESC, first_index)::INTEGER AS report_pos,
    type_label, aircraft, is_total
FROM lines
