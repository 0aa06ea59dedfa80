-- Each month's payments by type.
WITH purchases AS (
    SELECT order_id, strftime(min(order_purchase_timestamp), '%Y-%m') AS purchase_month
    FROM shop_orders GROUP BY order_id
),
mix AS (
    SELECT purchase_month, payment_type, count(*) AS payment_count,
           count(DISTINCT order_id) AS order_count,
           sum(round(coalesce(payment_value, 0) * 100))::BIGINT AS paid_cents,
           avg(payment_installments) AS mean_installments
    FROM shop_payments LEFT JOIN purchases USING (order_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_installments),
       paid_cents / nullif(sum(paid_cents) OVER (PARTITION BY purchase_month), 0) AS value_share,
       mean_installments
FROM mix
