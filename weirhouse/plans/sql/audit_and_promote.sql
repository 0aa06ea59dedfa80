-- The verdict of the preset checks on each audited table.
WITH judged AS (
    SELECT 'orders' AS table_name, count(*) AS source_rows,
           count(order_id) < count(*) AS refused,
           (count(*) NOT BETWEEN 90000 AND 100000)::INT
           + (count(DISTINCT order_id) < count(order_id))::INT
           + (count(*) FILTER (WHERE order_status NOT IN
               ('delivered', 'invoiced', 'shipped', 'processing', 'unavailable', 'canceled',
                'created', 'approved')
             ) > 0)::INT AS failures
    FROM shop_orders
    UNION ALL
    SELECT 'customers', count(*),
           least(count(customer_id), count(customer_unique_id), count(customer_zip_code_prefix))
           < count(*),
           (count(*) NOT BETWEEN 90000 AND 100000)::INT
    FROM shop_customers
    UNION ALL
    SELECT 'payments', count(*),
           least(count(order_id), count(payment_sequential),
               count(payment_installments)) < count(*),
           (min(payment_value) IS DISTINCT FROM 0)::INT
           + (count(*) FILTER (WHERE payment_type NOT IN
               ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')) > 0)::INT
    FROM shop_payments
)
SELECT table_name,
       CASE WHEN refused THEN 'error' WHEN failures = 0 THEN 'promoted' ELSE 'rejected' END
           AS outcome,
       source_rows,
       CASE WHEN NOT refused THEN failures END AS failed_checks,
       CASE WHEN NOT refused AND failures = 0 THEN source_rows END AS staged_rows
FROM judged
