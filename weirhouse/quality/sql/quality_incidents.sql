-- Unbroken runs of days on which a check on the order feed fails.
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
failures AS (
    SELECT *, day - (row_number() OVER (PARTITION BY check_name ORDER BY day))::INT AS run
    FROM (UNPIVOT daily ON repeated_update, invalid_status INTO NAME check_name VALUE unexpected)
    WHERE unexpected > 0
)
SELECT check_name, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count,
       sum(unexpected)::BIGINT AS unexpected_rows,
       max(day) = (SELECT max(day) FROM daily) AS ongoing
FROM failures
GROUP BY check_name, run
