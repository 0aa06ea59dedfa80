-- Orders whose payments do not match their items.
WITH paid AS (
    SELECT order_id, sum(round(coalesce(payment_value, 0) * 100))::BIGINT AS paid_cents
    FROM shop_payments GROUP BY order_id
),
due AS (
    SELECT order_id,
           sum(round(coalesce(price, 0) * 100) + round(coalesce(freight_value, 0) * 100))::BIGINT
               AS due_cents
    FROM shop_order_items GROUP BY order_id
)
SELECT order_id, paid_cents, due_cents,
       coalesce(paid_cents, 0) - coalesce(due_cents, 0) AS difference_cents,
       CASE WHEN due_cents IS NULL THEN 'no_items' WHEN paid_cents IS NULL THEN 'no_payments'
            WHEN paid_cents > due_cents THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM paid FULL JOIN due USING (order_id)
WHERE coalesce(abs(paid_cents - due_cents) > 1, true)
