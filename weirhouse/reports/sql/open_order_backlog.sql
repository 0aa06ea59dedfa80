-- Orders opened, closed and still open per day.
WITH spans AS (
    SELECT min(order_purchase_timestamp)::DATE AS opened,
           min(order_delivered_customer_date)::DATE AS delivered
    FROM shop_orders
    GROUP BY order_id
    HAVING opened IS NOT NULL
        AND count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) = 0
),
moves (backlog_date, change) AS (
    SELECT opened, 1 FROM spans
    UNION ALL SELECT greatest(opened, delivered), -1 FROM spans WHERE delivered IS NOT NULL
)
SELECT backlog_date, count(*) FILTER (WHERE change > 0) AS opened_orders,
       count(*) FILTER (WHERE change < 0) AS closed_orders,
       (sum(sum(change)) OVER (ORDER BY backlog_date))::BIGINT AS open_orders
FROM moves
GROUP BY backlog_date
