-- Pairs of products that share at least two orders.
WITH members AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
