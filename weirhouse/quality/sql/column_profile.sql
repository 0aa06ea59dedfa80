-- Counts and ranges of every column of the nine raw tables.
WITH columns (table_name, column_name, column_type, row_count) AS (
    SELECT 'shop_orders', column_name, column_type, (SELECT count(*) FROM shop_orders)
    FROM (DESCRIBE shop_orders)
    UNION ALL
    SELECT 'shop_customers', column_name, column_type, (SELECT count(*) FROM shop_customers)
    FROM (DESCRIBE shop_customers)
    UNION ALL
    SELECT 'shop_payments', column_name, column_type, (SELECT count(*) FROM shop_payments)
    FROM (DESCRIBE shop_payments)
    UNION ALL
    SELECT 'shop_order_items', column_name, column_type, (SELECT count(*) FROM shop_order_items)
    FROM (DESCRIBE shop_order_items)
    UNION ALL
    SELECT 'shop_products', column_name, column_type, (SELECT count(*) FROM shop_products)
    FROM (DESCRIBE shop_products)
    UNION ALL
    SELECT 'shop_reviews', column_name, column_type, (SELECT count(*) FROM shop_reviews)
    FROM (DESCRIBE shop_reviews)
    UNION ALL
    SELECT 'shop_sellers', column_name, column_type, (SELECT count(*) FROM shop_sellers)
    FROM (DESCRIBE shop_sellers)
    UNION ALL
    SELECT 'shop_geolocation', column_name, column_type, (SELECT count(*) FROM shop_geolocation)
    FROM (DESCRIBE shop_geolocation)
    UNION ALL
    SELECT 'shop_category_names', column_name, column_type,
           (SELECT count(*) FROM shop_category_names)
    FROM (DESCRIBE shop_category_names)
),
cells (table_name, column_name, value) AS (
    SELECT 'shop_orders', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_customers', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_payments', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_payments) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_order_items', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_order_items) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_products', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_products) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_reviews', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_reviews) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_sellers', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_sellers) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_geolocation', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_geolocation) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_category_names', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_category_names) ON COLUMNS(*))
),
typed AS (
    SELECT *,
           CASE WHEN column_type IN ('BIGINT', 'DOUBLE') THEN value::DOUBLE END AS number,
           CASE WHEN column_type IN ('TIMESTAMP', 'DATE') THEN value::TIMESTAMP END AS moment
    FROM columns LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, row_count, row_count - count(value) AS null_count,
       if(column_type = 'DOUBLE', count(DISTINCT number), count(DISTINCT value)) AS distinct_count,
       min(number) AS min_number, max(number) AS max_number, avg(number) AS mean_number,
       min(moment) AS min_time, max(moment) AS max_time,
       CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (WHERE value = '') END AS empty_count,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(value))::INT END AS max_length
FROM typed
GROUP BY table_name, column_name, column_type, row_count
