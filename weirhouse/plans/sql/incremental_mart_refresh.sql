-- The mart, rebuilt in full from the updated orders.
WITH updated_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
    UNION ALL
    SELECT order_id, customer_id, order_status, order_purchase_timestamp
    FROM shop_orders ANTI JOIN order_updates USING (order_id)
),
totals AS (
    SELECT order_id, sum(payment_value) AS total_order_value
    FROM shop_payments
    GROUP BY order_id
),
mart AS (
    SELECT order_id, customer_id, order_purchase_timestamp,
           strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month,
           customer_unique_id, customer_state, total_order_value
    FROM updated_orders
    JOIN totals USING (order_id)
    JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered'
)
SELECT * FROM mart
