-- Three checks on each day of the order feed.
WITH daily AS (
    SELECT received_at::DATE AS day, count(*) AS row_count,
           count(*) FILTER (WHERE copies > 1) AS repeated_update,
           count(*) FILTER (WHERE order_status NOT IN
               ('delivered', 'invoiced', 'shipped', 'processing', 'unavailable', 'canceled',
                'created', 'approved')
           ) AS invalid_status
    FROM (SELECT *, count(*) OVER (PARTITION BY update_id) AS copies FROM order_updates)
    GROUP BY day
),
results (day, check_id, observed_count, success) AS (
    SELECT day, 1, row_count, row_count >= 20 FROM daily
    UNION ALL SELECT day, 2, repeated_update, repeated_update = 0 FROM daily
    UNION ALL SELECT day, 3, invalid_status, invalid_status = 0 FROM daily
)
SELECT strftime(day, '%Y%m%d-000000') AS run_name, day::TIMESTAMP AS run_time,
       check_id, observed_count, success
FROM results
