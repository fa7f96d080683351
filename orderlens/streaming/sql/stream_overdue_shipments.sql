WITH feed AS (
    SELECT * FROM order_updates WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
), shipments AS (
    SELECT order_id, min(updated_at) AS shipped_at
    FROM feed
    WHERE order_status = 'shipped'
    GROUP BY ALL
)
SELECT s.order_id, s.shipped_at, min(f.updated_at) AS closed_at
FROM shipments s
LEFT JOIN feed f
    ON f.order_id = s.order_id
    AND f.updated_at >= s.shipped_at
    AND f.order_status IN ('delivered', 'canceled', 'unavailable')
WHERE s.shipped_at + INTERVAL 14 DAYS < (SELECT max(updated_at) FROM feed)
GROUP BY s.order_id, s.shipped_at
HAVING closed_at IS NULL OR closed_at > s.shipped_at + INTERVAL 14 DAYS
