-- The divergence of each month's payment types from those before 2018.
WITH purchases AS (
    SELECT order_id, strftime(min(order_purchase_timestamp), '%Y-%m') AS purchase_month
    FROM shop_orders GROUP BY order_id
),
classes AS (
    SELECT unnest(['credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined', 'other'])
               AS class
),
payments AS (
    SELECT purchase_month, coalesce(class, 'other') AS class
    FROM shop_payments JOIN purchases USING (order_id) LEFT JOIN classes ON payment_type = class
),
counts AS (
    SELECT m.purchase_month,
           (SELECT count(*) + 1 FROM payments p
            WHERE p.purchase_month = m.purchase_month AND p.class = c.class) AS seen,
           (SELECT count(*) + 1 FROM payments p
            WHERE p.purchase_month < '2018' AND p.class = c.class) AS usual
    FROM (SELECT DISTINCT purchase_month FROM payments WHERE purchase_month >= '2018') m, classes c
),
shares AS (
    SELECT purchase_month, seen, seen / sum(seen) OVER whole AS p,
           usual / sum(usual) OVER whole AS q
    FROM counts
    WINDOW whole AS (PARTITION BY purchase_month)
)
SELECT purchase_month, sum(seen - 1)::BIGINT AS payment_count, sum(p * ln(p / q)) AS divergence,
       sum(p * ln(p / q)) > 0.1 AS drifted
FROM shares
GROUP BY purchase_month
