-- Each year's categories ranked by delivered revenue.
WITH delivered AS (
    SELECT order_id, min(order_purchase_timestamp) AS purchased
    FROM shop_orders
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    GROUP BY order_id
),
products AS (
    SELECT product_id, min(product_category_name) AS product_category_name
    FROM shop_products GROUP BY product_id
),
translations AS (
    SELECT product_category_name, min(category_name_english) AS english
    FROM shop_category_names GROUP BY product_category_name
),
sales AS (
    SELECT year(purchased)::INT AS purchase_year,
           coalesce(english, product_category_name, 'unknown') AS category,
           count(*) AS item_count, count(DISTINCT order_id) AS order_count,
           sum(round(coalesce(price, 0) * 100))::BIGINT AS revenue_cents
    FROM shop_order_items
    JOIN delivered USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN translations USING (product_category_name)
    GROUP BY ALL
)
SELECT *, revenue_cents / nullif(sum(revenue_cents) OVER (PARTITION BY purchase_year), 0)
           AS revenue_share,
       (rank() OVER (PARTITION BY purchase_year ORDER BY revenue_cents DESC))::INT AS revenue_rank
FROM sales
