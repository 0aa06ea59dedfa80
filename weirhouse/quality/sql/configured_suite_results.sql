-- The outcome of every declared check, from all values laid out as text.
WITH sizes (target_table, row_count) AS (
    SELECT 'shop_orders', count(*) FROM shop_orders
    UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
    UNION ALL SELECT 'shop_payments', count(*) FROM shop_payments
),
types (target_table, target_column, column_type) AS (
    SELECT 'shop_orders', column_name, column_type FROM (DESCRIBE shop_orders)
    UNION ALL SELECT 'shop_customers', column_name, column_type FROM (DESCRIBE shop_customers)
    UNION ALL SELECT 'shop_payments', column_name, column_type FROM (DESCRIBE shop_payments)
),
cells (target_table, target_column, value) AS (
    SELECT 'shop_orders', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_customers', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'shop_payments', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM shop_payments) ON COLUMNS(*))
),
counts AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
measures AS (
    SELECT check_id, min(try_cast(value AS DOUBLE)) AS least_value,
           sum(n) FILTER (WHERE n > 1) AS repeated,
           sum(n) FILTER (WHERE NOT coalesce(list_contains(value_set, value), false)) AS outside
    FROM check_definitions JOIN counts USING (target_table, target_column)
    GROUP BY check_id
),
judged AS (
    SELECT *,
           coalesce(CASE check_type
               WHEN 'row_count_between' THEN row_count IS NOT NULL
               WHEN 'min_between' THEN column_type IN ('BIGINT', 'DOUBLE')
               WHEN 'values_unique' THEN column_type IS NOT NULL
               WHEN 'distinct_in_set' THEN column_type = 'VARCHAR' END, false) AS is_sound,
           CASE check_type
               WHEN 'row_count_between' THEN row_count
               WHEN 'min_between' THEN least_value
               WHEN 'values_unique' THEN coalesce(repeated, 0)
               WHEN 'distinct_in_set' THEN coalesce(outside, 0) END::DOUBLE AS measured
    FROM check_definitions
    LEFT JOIN sizes USING (target_table)
    LEFT JOIN types USING (target_table, target_column)
    LEFT JOIN measures USING (check_id)
)
SELECT check_id, suite,
       CASE WHEN NOT is_sound THEN 'error'
            WHEN check_type IN ('values_unique', 'distinct_in_set')
                THEN if(measured = 0, 'passed', 'failed')
            WHEN measured BETWEEN coalesce(min_value, measured) AND coalesce(max_value, measured)
                THEN 'passed'
            ELSE 'failed' END AS outcome,
       CASE WHEN is_sound THEN measured END AS observed_value
FROM judged
