-- The size of the destination after each of five copies of the payments.
WITH payments AS (SELECT count(*) AS n, coalesce(sum(payment_value), 0) AS total FROM shop_payments)
SELECT 1 AS copy_number, 'refused' AS outcome, NULL::BIGINT AS table_rows,
       NULL::DOUBLE AS total_value
UNION ALL SELECT 2, 'copied', n, total FROM payments
UNION ALL SELECT 3, CASE WHEN n = 0 THEN 'copied' ELSE 'refused' END, n, total FROM payments
UNION ALL SELECT 4, 'copied', 2 * n, 2 * total FROM payments
UNION ALL
SELECT 5, 'copied', count(*), coalesce(sum(payment_value), 0)
FROM shop_payments
WHERE payment_type = 'voucher'
