-- The status check over 24-hour windows that start every six hours.
SELECT time_bucket(INTERVAL 6 HOUR, updated_at) - to_hours(hours_back) AS window_start,
       count(*) AS element_count, count(*) - count(order_status) AS missing_count,
       count(*) FILTER (WHERE order_status NOT IN
           ('delivered', 'invoiced', 'shipped', 'processing', 'unavailable', 'canceled', 'created',
            'approved')
       ) AS unexpected_count,
       unexpected_count = 0 AS success
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM order_updates)
GROUP BY window_start
