-- Entries without a sighting that on 2026-03-15 had not been seen for over 30 days.
SELECT airline, entry_index, entry.registration, entry.tracking.last_seen,
    (DATE '2026-03-15' - entry.tracking.last_seen)::INTEGER AS days_unseen,
    count(*) OVER (PARTITION BY airline) AS stale_total,
    row_number() OVER (PARTITION BY airline ORDER BY entry_index) <= 5 AS in_preview
FROM ${fleet/catalog_entries} e
WHERE coalesce(DATE '2026-03-15' - entry.tracking.last_seen > 30, true) AND NOT EXISTS (
    SELECT 1 FROM ${fleet/daily_sightings} s WHERE s.airline = e.airline AND s.registration = e.entry.registration
)
