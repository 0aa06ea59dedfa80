-- Orders whose payments are not numbered 1 to n.
WITH numbered AS (
    SELECT order_id, CASE WHEN payment_sequential >= 1 THEN payment_sequential END AS number,
           count(*) OVER (PARTITION BY order_id, payment_sequential) AS copies
    FROM shop_payments
)
SELECT order_id, count(*) AS payment_rows, count(*) - count(number) AS invalid_rows,
       coalesce(max(number), 0) AS highest_number,
       coalesce(max(number), 0) - count(DISTINCT number) AS missing_numbers,
       count(DISTINCT number) FILTER (WHERE copies > 1) AS repeated_numbers
FROM numbered
GROUP BY order_id
HAVING count(DISTINCT number) <> count(*) OR max(number) <> count(*)
