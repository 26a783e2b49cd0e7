-- Logged switches to and from high-speed wifi per airline and month.
WITH switches AS (
    SELECT DISTINCT airline, entry.registration, day, item.old_value, item.new_value,
        coalesce(item.new_value = 'high-speed', false)::INTEGER
            - coalesce(item.old_value = 'high-speed', false)::INTEGER AS step
    FROM ${fleet/history_items}
    WHERE item.property = 'connectivity.wifi' AND day IS NOT NULL AND entry.registration IS NOT NULL
)
SELECT airline, date_trunc('month', day)::DATE AS month_start, count(*) FILTER (step > 0) AS upgrades,
    count(*) FILTER (step < 0) AS downgrades,
    sum(sum(step)) OVER (PARTITION BY airline ORDER BY month_start)::BIGINT AS net_to_date
FROM switches
WHERE step != 0
GROUP BY airline, month_start
