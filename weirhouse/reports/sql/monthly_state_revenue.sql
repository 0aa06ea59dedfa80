-- Revenue by month and state, with subtotals and a grand total.
WITH totals AS (
    SELECT order_id, sum(payment_value) AS total_order_value
    FROM shop_payments
    GROUP BY order_id
),
mart AS (
    SELECT order_id, customer_id, order_purchase_timestamp,
           strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month,
           customer_unique_id, customer_state, total_order_value
    FROM shop_orders
    JOIN totals USING (order_id)
    JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered'
)
SELECT CASE grouping(order_year_month, customer_state)
           WHEN 0 THEN 'month_state' WHEN 1 THEN 'month' WHEN 2 THEN 'state' ELSE 'total' END
               AS grain,
       order_year_month, customer_state, count(*) AS mart_rows,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS buyer_count,
       sum(total_order_value) AS revenue, avg(total_order_value) AS average_value
FROM mart
GROUP BY CUBE (order_year_month, customer_state)
HAVING count(*) > 0
