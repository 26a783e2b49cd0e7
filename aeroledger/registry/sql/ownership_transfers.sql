-- The published rows at which an airframe's owner changes.
WITH owned AS (
    SELECT *, regexp_replace(upper(registrant_name), '[^\pL\pN]', '', 'g') AS owner FROM registry_published
    WHERE regexp_full_match(airframe_id, '[^|]+\|[^|]+\|[^|]+')
), acquired AS (
    SELECT *, lag(registrant_name) OVER timeline AS old_owner FROM owned
    WHERE owner NOT IN ('', 'NAN', 'NONE')
    WINDOW timeline AS (PARTITION BY airframe_id ORDER BY download_date, row_pos)
    QUALIFY owner IS DISTINCT FROM lag(owner) OVER timeline
)
SELECT row_pos, airframe_id, registration_number, download_date AS transfer_date,
    old_owner, registrant_name AS new_owner,
    (download_date - lag(download_date) OVER (PARTITION BY airframe_id ORDER BY download_date, row_pos))::INTEGER
        AS days_held
FROM acquired
QUALIFY days_held IS NOT NULL
