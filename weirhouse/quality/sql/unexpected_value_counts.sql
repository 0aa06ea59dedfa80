-- Statuses and payment types outside their allowed sets.
WITH cells (column_name, value, allowed) AS (
    SELECT 'order_status', order_status,
           ['delivered', 'invoiced', 'shipped', 'processing', 'unavailable', 'canceled', 'created',
            'approved']
    FROM shop_orders
    UNION ALL
    SELECT 'payment_type', payment_type,
           ['credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined']
    FROM shop_payments
),
counts AS (
    SELECT *, count(*) AS row_count,
           translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS tidied
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT column_name, value AS unexpected_value, row_count,
       100 * row_count / sum(row_count) OVER (PARTITION BY column_name) AS row_percent,
       CASE WHEN list_contains(allowed, tidied) THEN tidied END AS likely_value
FROM counts
QUALIFY NOT list_contains(allowed, value)
