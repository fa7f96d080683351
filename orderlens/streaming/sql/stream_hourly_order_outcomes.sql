SELECT date_trunc('hour', updated_at) AS hour_start,
       count(*) FILTER (NOT late) AS updates,
       count(*) FILTER (NOT late AND order_status IN ('canceled', 'unavailable')) AS is_failed,
       count(*) FILTER (NOT late AND order_status = 'delivered') AS is_delivered,
       count(*) FILTER (late) AS late_updates
FROM (SELECT DISTINCT *, received_at > updated_at + INTERVAL 24 HOURS AS late FROM order_updates)
WHERE updated_at IS NOT NULL
GROUP BY ALL
