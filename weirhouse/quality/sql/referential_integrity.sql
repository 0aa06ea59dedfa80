-- Null and dangling ids for each link between the raw tables.
WITH links (child_table, child_column, child_rows, null_rows, orphan_rows, orphan_keys) AS (
    SELECT 'shop_orders', 'customer_id', count(*), count(*) - count(id),
           count(id) FILTER (WHERE known IS NULL), count(DISTINCT id) FILTER (WHERE known IS NULL)
    FROM (SELECT customer_id AS id FROM shop_orders)
    LEFT JOIN (SELECT DISTINCT customer_id AS known FROM shop_customers) ON id = known
    UNION ALL
    SELECT 'shop_payments', 'order_id', count(*), count(*) - count(id),
           count(id) FILTER (WHERE known IS NULL), count(DISTINCT id) FILTER (WHERE known IS NULL)
    FROM (SELECT order_id AS id FROM shop_payments)
    LEFT JOIN (SELECT DISTINCT order_id AS known FROM shop_orders) ON id = known
    UNION ALL
    SELECT 'shop_order_items', 'order_id', count(*), count(*) - count(id),
           count(id) FILTER (WHERE known IS NULL), count(DISTINCT id) FILTER (WHERE known IS NULL)
    FROM (SELECT order_id AS id FROM shop_order_items)
    LEFT JOIN (SELECT DISTINCT order_id AS known FROM shop_orders) ON id = known
    UNION ALL
    SELECT 'shop_reviews', 'order_id', count(*), count(*) - count(id),
           count(id) FILTER (WHERE known IS NULL), count(DISTINCT id) FILTER (WHERE known IS NULL)
    FROM (SELECT order_id AS id FROM shop_reviews)
    LEFT JOIN (SELECT DISTINCT order_id AS known FROM shop_orders) ON id = known
    UNION ALL
    SELECT 'shop_order_items', 'product_id', count(*), count(*) - count(id),
           count(id) FILTER (WHERE known IS NULL), count(DISTINCT id) FILTER (WHERE known IS NULL)
    FROM (SELECT product_id AS id FROM shop_order_items)
    LEFT JOIN (SELECT DISTINCT product_id AS known FROM shop_products) ON id = known
    UNION ALL
    SELECT 'shop_order_items', 'seller_id', count(*), count(*) - count(id),
           count(id) FILTER (WHERE known IS NULL), count(DISTINCT id) FILTER (WHERE known IS NULL)
    FROM (SELECT seller_id AS id FROM shop_order_items)
    LEFT JOIN (SELECT DISTINCT seller_id AS known FROM shop_sellers) ON id = known
    UNION ALL
    SELECT 'shop_products', 'product_category_name', count(*), count(*) - count(id),
           count(id) FILTER (WHERE known IS NULL), count(DISTINCT id) FILTER (WHERE known IS NULL)
    FROM (SELECT product_category_name AS id FROM shop_products)
    LEFT JOIN (SELECT DISTINCT product_category_name AS known FROM shop_category_names)
        ON id = known
    UNION ALL
    SELECT 'shop_customers', 'customer_zip_code_prefix', count(*), count(*) - count(id),
           count(id) FILTER (WHERE known IS NULL), count(DISTINCT id) FILTER (WHERE known IS NULL)
    FROM (SELECT customer_zip_code_prefix AS id FROM shop_customers)
    LEFT JOIN (SELECT DISTINCT zip_code_prefix AS known FROM shop_geolocation) ON id = known
    UNION ALL
    SELECT 'shop_sellers', 'seller_zip_code_prefix', count(*), count(*) - count(id),
           count(id) FILTER (WHERE known IS NULL), count(DISTINCT id) FILTER (WHERE known IS NULL)
    FROM (SELECT seller_zip_code_prefix AS id FROM shop_sellers)
    LEFT JOIN (SELECT DISTINCT zip_code_prefix AS known FROM shop_geolocation) ON id = known
)
SELECT * FROM links
