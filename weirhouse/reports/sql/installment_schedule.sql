-- Installments by month of purchase and month due.
WITH delivered AS (
    SELECT order_id, min(order_purchase_timestamp) AS purchased
    FROM shop_orders
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    GROUP BY order_id
),
plans AS (
    SELECT date_trunc('month', purchased) AS start, round(payment_value * 100)::BIGINT AS cents,
           if(payment_installments BETWEEN 1 AND 24, payment_installments, 1) AS n
    FROM shop_payments JOIN delivered USING (order_id)
    WHERE payment_value > 0
)
SELECT strftime(start, '%Y-%m') AS purchase_month,
       strftime(start + to_months(step::INT), '%Y-%m') AS due_month,
       count(*) AS installment_count,
       sum(cents // n + if(step = 0, cents % n, 0))::BIGINT AS due_cents
FROM (SELECT *, unnest(range(n)) AS step FROM plans)
GROUP BY ALL
