-- The difference per month between the whole mart after and before the updates.
WITH both_states AS (
    SELECT -1 AS sign, order_id, customer_id, order_status, order_purchase_timestamp
    FROM shop_orders
    UNION ALL
    SELECT 1, order_id, customer_id, order_status, order_purchase_timestamp
    FROM shop_orders ANTI JOIN order_updates USING (order_id)
    UNION ALL
    SELECT 1, order_id, customer_id, order_status, order_purchase_timestamp
    FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
),
totals AS (
    SELECT order_id, coalesce(sum(round(payment_value * 100)), 0)::BIGINT AS cents
    FROM shop_payments GROUP BY order_id
)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month,
       sum(sign)::BIGINT AS row_change, sum(sign * cents)::BIGINT AS cents_change
FROM both_states JOIN totals USING (order_id) JOIN shop_customers USING (customer_id)
WHERE order_status = 'delivered'
GROUP BY order_year_month
HAVING row_change <> 0 OR cents_change <> 0
