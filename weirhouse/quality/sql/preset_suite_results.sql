-- The six preset checks with their measurements.
WITH observed (suite, check_id, check_type, column_name, success, observed_value) AS (
    SELECT 'orders', 1, 'row_count_between', NULL, count(*) BETWEEN 90000 AND 100000,
           count(*)::DOUBLE
    FROM shop_orders
    UNION ALL
    SELECT 'customers', 1, 'row_count_between', NULL, count(*) BETWEEN 90000 AND 100000, count(*)
    FROM shop_customers
    UNION ALL
    SELECT 'payments', 1, 'min_between', 'payment_value',
           coalesce(min(payment_value) = 0, false), min(payment_value)
    FROM shop_payments
),
counted (
    suite, check_id, check_type, column_name, element_count, value_count, unexpected_count
) AS (
    SELECT 'orders', 2, 'values_unique', 'order_id', count(*), count(order_id),
           count(order_id) FILTER (WHERE copies > 1)
    FROM (SELECT order_id, count(*) OVER (PARTITION BY order_id) AS copies FROM shop_orders)
    UNION ALL
    SELECT 'orders', 3, 'distinct_in_set', 'order_status', count(*), count(order_status),
           count(*) FILTER (WHERE order_status NOT IN
               ('delivered', 'invoiced', 'shipped', 'processing', 'unavailable', 'canceled',
                'created', 'approved'))
    FROM shop_orders
    UNION ALL
    SELECT 'payments', 2, 'distinct_in_set', 'payment_type', count(*), count(payment_type),
           count(*) FILTER (WHERE payment_type NOT IN
               ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'))
    FROM shop_payments
)
SELECT * FROM observed
UNION ALL BY NAME
SELECT suite, check_id, check_type, column_name, unexpected_count = 0 AS success, element_count,
       element_count - value_count AS missing_count, unexpected_count,
       100 * unexpected_count / nullif(value_count, 0) AS unexpected_percent
FROM counted
