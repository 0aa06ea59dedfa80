-- New orders that made no progress within a day.
WITH created AS (
    SELECT order_id, min(updated_at) AS created_at, min(updated_at) + INTERVAL 24 HOUR AS deadline
    FROM order_updates WHERE order_status = 'created' GROUP BY order_id
),
followed AS (
    SELECT *, (
        SELECT min(updated_at) FROM order_updates u
        WHERE u.order_id = created.order_id AND order_status <> 'created'
            AND updated_at >= created_at
    ) AS progressed_at
    FROM created
)
SELECT *
FROM followed
WHERE deadline < (SELECT max(updated_at) FROM order_updates)
  AND (progressed_at IS NULL OR progressed_at > deadline)
