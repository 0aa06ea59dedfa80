-- A trend plus a level per weekday for each state, extended by four weeks.
WITH totals AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS value
    FROM shop_payments
    GROUP BY order_id
),
mart AS (
    SELECT order_id, customer_id, order_purchase_timestamp,
           strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month,
           customer_unique_id, customer_state, value
    FROM shop_orders
    JOIN totals USING (order_id)
    JOIN shop_customers USING (customer_id)
    WHERE order_status = 'delivered'
),
sales AS (
    SELECT customer_state, order_purchase_timestamp::DATE - DATE '2016-01-01' AS t,
           sum(value) AS revenue
    FROM mart
    WHERE customer_state IS NOT NULL AND year(order_purchase_timestamp) BETWEEN 2016 AND 2018
    GROUP BY ALL
),
history AS (
    SELECT customer_state, t, coalesce(revenue, 0) AS y,
           avg(t) OVER weekday AS mean_t, avg(coalesce(revenue, 0)) OVER weekday AS mean_y
    FROM (SELECT DISTINCT customer_state FROM sales) CROSS JOIN range(1096) days (t)
    LEFT JOIN sales USING (customer_state, t)
    WINDOW weekday AS (PARTITION BY customer_state, t % 7)
),
slopes AS (
    SELECT customer_state, regr_slope(y - mean_y, t - mean_t) AS slope FROM history GROUP BY ALL
)
SELECT customer_state, DATE '2016-01-01' + ahead::INT AS forecast_date,
       mean_y + slope * (ahead - mean_t) AS forecast_revenue
FROM history
JOIN slopes USING (customer_state)
JOIN range(1096, 1124) future (ahead) ON t = ahead % 7
