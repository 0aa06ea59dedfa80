-- The nulls in each required column.
WITH counts (table_name, column_name, row_count, value_count) AS (
    SELECT 'shop_orders', 'order_id', count(*), count(order_id)
    FROM shop_orders
    UNION ALL
    SELECT 'shop_customers', 'customer_id', count(*), count(customer_id)
    FROM shop_customers
    UNION ALL
    SELECT 'shop_customers', 'customer_unique_id', count(*), count(customer_unique_id)
    FROM shop_customers
    UNION ALL
    SELECT 'shop_customers', 'customer_zip_code_prefix', count(*), count(customer_zip_code_prefix)
    FROM shop_customers
    UNION ALL
    SELECT 'shop_payments', 'order_id', count(*), count(order_id)
    FROM shop_payments
    UNION ALL
    SELECT 'shop_payments', 'payment_sequential', count(*), count(payment_sequential)
    FROM shop_payments
    UNION ALL
    SELECT 'shop_payments', 'payment_installments', count(*), count(payment_installments)
    FROM shop_payments
)
SELECT table_name, column_name, row_count, row_count - value_count AS null_count,
       bool_and(row_count = value_count) OVER (PARTITION BY table_name) AS table_loads
FROM counts
