-- Sets of categories that many orders contain, from all subsets of every basket.
WITH RECURSIVE products AS (
    SELECT product_id, min(product_category_name) AS category FROM shop_products GROUP BY product_id
),
members AS (
    SELECT DISTINCT order_id, category
    FROM shop_order_items JOIN products USING (product_id)
    WHERE category IS NOT NULL
),
subsets (order_id, categories, set_size, last_category) AS (
    SELECT order_id, category, 1, category FROM members
    UNION ALL
    SELECT order_id, categories || ',' || category, set_size + 1, category
    FROM subsets JOIN members USING (order_id)
    WHERE category > last_category
)
SELECT categories, set_size, count(*) AS order_count,
       count(*) / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM subsets
GROUP BY categories, set_size
HAVING count(*) >= 3 AND count(*) * 1000 >= (SELECT count(DISTINCT order_id) FROM members)
