-- The stored years after writing all orders, and then only the recent ones.
WITH writes AS (
    SELECT 1 AS write_number, order_purchase_timestamp AS purchased FROM shop_orders
    UNION ALL
    SELECT 2, order_purchase_timestamp
    FROM shop_orders
    WHERE order_purchase_timestamp IS NULL OR order_purchase_timestamp >= '2018-01-01'
)
SELECT write_number, year(purchased)::INT AS purchase_year, count(*) AS row_count,
       min(purchased) AS first_purchase, max(purchased) AS last_purchase
FROM writes
GROUP BY ALL
