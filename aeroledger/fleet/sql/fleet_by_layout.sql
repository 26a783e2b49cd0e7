-- Each airline's entries per type and cabin layout. English uses the root Unicode collation unchanged.
SELECT airline, type_label, layout,
    row_number() OVER (
        PARTITION BY airline ORDER BY icu_sort_key(type_label, 'en'), icu_sort_key(layout, 'en'), min(entry_index)
    )::INTEGER AS report_pos,
    coalesce(first(entry.cabin.total_seats ORDER BY entry_index), 0) AS seats, count(*) AS aircraft,
    count(*) FILTER (entry.connectivity.wifi = 'high-speed') AS high_speed,
    floor(high_speed / aircraft * 100 + 0.5)::INTEGER AS high_speed_pct
FROM (SELECT *, coalesce(nullif(entry.cabin.physical_configuration, ''), '-') AS layout FROM ${fleet/labelled_entries})
GROUP BY airline, type_label, layout
