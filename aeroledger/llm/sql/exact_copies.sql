WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS compact
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY compact ORDER BY characters DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY compact) AS group_size,
       doc_id = keep_id AS kept,
       sha256(compact) AS text_sha256
FROM texts
