-- One row per stored history item, with the real date that its timestamp starts with.
SELECT *, try_cast(regexp_extract(item.timestamp, '^\d{4}-\d\d-\d\d') AS DATE) AS day
FROM (
    SELECT *, unnest(range(len(entry.history))) AS item_index, unnest(entry.history) AS item
    FROM ${fleet/catalog_entries}
)
