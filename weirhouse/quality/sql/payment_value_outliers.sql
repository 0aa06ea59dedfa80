-- Payments beyond three interquartile ranges from the quartiles of their type.
WITH ranked AS (
    SELECT order_id, payment_sequential, payment_type,
           round(payment_value * 100)::BIGINT AS value_cents,
           row_number() OVER (PARTITION BY payment_type ORDER BY payment_value) AS place,
           count(*) OVER (PARTITION BY payment_type) AS n
    FROM shop_payments
    WHERE payment_value IS NOT NULL
),
quartiles AS (
    SELECT *, max(if(place = ceil(n / 4), value_cents, NULL)) OVER (PARTITION BY payment_type)
               AS q1,
           max(if(place = ceil(3 * n / 4), value_cents, NULL)) OVER (PARTITION BY payment_type)
               AS q3
    FROM ranked
)
SELECT order_id, payment_sequential, payment_type, value_cents,
       q1 - 3 * (q3 - q1) AS low_fence_cents, q3 + 3 * (q3 - q1) AS high_fence_cents
FROM quartiles
WHERE value_cents NOT BETWEEN low_fence_cents AND high_fence_cents
