-- The periods in which each order kept one status.
WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM order_updates WHERE order_status IS NOT NULL)
    QUALIFY order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at, update_id)
)
SELECT order_id, (row_number() OVER in_turn)::INT AS version_number, order_status,
       updated_at AS valid_from, lead(updated_at) OVER in_turn AS valid_to,
       lead(updated_at) OVER in_turn IS NULL AS is_current
FROM changes
WINDOW in_turn AS (PARTITION BY order_id ORDER BY updated_at, update_id)
