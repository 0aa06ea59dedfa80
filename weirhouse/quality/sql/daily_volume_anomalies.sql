-- Each day's orders against the median of the 28 days before.
WITH daily AS (
    SELECT order_purchase_timestamp::DATE AS purchase_date, count(DISTINCT order_id) AS n
    FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY purchase_date
),
calendar AS (
    SELECT unnest(
        generate_series(min(purchase_date) - 28, max(purchase_date), INTERVAL 1 DAY)
    )::DATE AS purchase_date
    FROM daily
),
judged AS (
    SELECT purchase_date, coalesce(n, 0) AS order_count,
           median(coalesce(n, 0)) OVER earlier AS baseline, count(n) OVER earlier AS busy_days
    FROM calendar LEFT JOIN daily USING (purchase_date)
    WINDOW earlier AS (ORDER BY purchase_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT purchase_date, order_count, baseline,
       CASE WHEN baseline = 0 THEN 'no_baseline' WHEN order_count > 2 * baseline THEN 'spike'
            WHEN 4 * order_count < baseline THEN 'drop' ELSE 'normal' END AS verdict
FROM judged
WHERE order_count > 0 OR busy_days > 0
