-- Columns whose values nearly all occur in a column of another table.
WITH columns (table_name, column_name, column_type) AS (
    SELECT 'shop_orders', column_name, column_type FROM (DESCRIBE shop_orders)
    UNION ALL SELECT 'shop_customers', column_name, column_type FROM (DESCRIBE shop_customers)
    UNION ALL SELECT 'shop_payments', column_name, column_type FROM (DESCRIBE shop_payments)
    UNION ALL SELECT 'shop_order_items', column_name, column_type FROM (DESCRIBE shop_order_items)
    UNION ALL SELECT 'shop_products', column_name, column_type FROM (DESCRIBE shop_products)
    UNION ALL SELECT 'shop_reviews', column_name, column_type FROM (DESCRIBE shop_reviews)
    UNION ALL SELECT 'shop_sellers', column_name, column_type FROM (DESCRIBE shop_sellers)
    UNION ALL SELECT 'shop_geolocation', column_name, column_type FROM (DESCRIBE shop_geolocation)
    UNION ALL SELECT 'shop_category_names', column_name, column_type
    FROM (DESCRIBE shop_category_names)
),
cells (table_name, column_name, value) AS (
    SELECT 'shop_orders', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_orders) ON COLUMNS(*))
    UNION
    SELECT 'shop_customers', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_customers) ON COLUMNS(*))
    UNION
    SELECT 'shop_payments', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_payments) ON COLUMNS(*))
    UNION
    SELECT 'shop_order_items', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_order_items) ON COLUMNS(*))
    UNION
    SELECT 'shop_products', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_products) ON COLUMNS(*))
    UNION
    SELECT 'shop_reviews', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_reviews) ON COLUMNS(*))
    UNION
    SELECT 'shop_sellers', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_sellers) ON COLUMNS(*))
    UNION
    SELECT 'shop_geolocation', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_geolocation) ON COLUMNS(*))
    UNION
    SELECT 'shop_category_names', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_category_names) ON COLUMNS(*))
),
ids AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS size
    FROM cells JOIN columns USING (table_name, column_name)
    WHERE column_type IN ('VARCHAR', 'BIGINT')
)
SELECT c.table_name AS child_table, c.column_name AS child_column,
       p.table_name AS parent_table, p.column_name AS parent_column,
       c.size AS child_values, count(*) / c.size AS found_share, count(*) / p.size AS used_share
FROM ids c JOIN ids p ON c.value = p.value AND c.table_name <> p.table_name
GROUP BY c.table_name, c.column_name, p.table_name, p.column_name, c.size, p.size
HAVING found_share >= 0.9
