-- All payments and the mart total, split by what the mart does with each order.
WITH totals AS (
    SELECT order_id, coalesce(sum(round(payment_value * 100)), 0)::BIGINT AS cents
    FROM shop_payments
    GROUP BY order_id
),
mart AS (
    SELECT order_id, customer_id, order_purchase_timestamp,
           strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month,
           customer_unique_id, customer_state, cents
    FROM shop_orders
    JOIN totals USING (order_id)
    JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered'
),
in_mart AS (SELECT order_id, count(*) AS copies, sum(cents) AS counted FROM mart GROUP BY order_id),
delivered AS (SELECT * FROM shop_orders WHERE order_status = 'delivered')
SELECT CASE WHEN order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'no_order'
            WHEN order_id NOT IN (SELECT order_id FROM delivered) THEN 'not_delivered'
            WHEN order_id NOT IN
                (SELECT order_id FROM delivered JOIN shop_customers USING (customer_id))
                THEN 'no_customer'
            WHEN cents IS NULL THEN 'no_payment'
            WHEN copies > 1 THEN 'counted_repeatedly'
            ELSE 'counted_once' END AS reason,
       count(*) AS order_count, coalesce(sum(cents), 0)::BIGINT AS paid_cents,
       coalesce(sum(copies), 0)::BIGINT AS mart_rows,
       coalesce(sum(counted), 0)::BIGINT AS mart_cents
FROM (SELECT order_id FROM shop_orders UNION SELECT order_id FROM shop_payments)
LEFT JOIN totals USING (order_id)
LEFT JOIN in_mart USING (order_id)
GROUP BY reason
