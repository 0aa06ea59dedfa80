-- The lag and disorder of the order feed per day of arrival.
WITH updates AS (
    SELECT received_at::DATE AS received_date,
           floor((epoch_us(received_at) - epoch_us(updated_at)) / 1000000)::BIGINT AS lag,
           EXISTS (
               SELECT 1 FROM order_updates other
               WHERE other.order_id = own.order_id
                 AND other.updated_at > own.updated_at AND other.received_at < own.received_at
           ) AS overtaken
    FROM (SELECT DISTINCT * FROM order_updates) own
)
SELECT received_date, count(*) AS update_count, count(*) FILTER (WHERE lag > 3600) AS late_updates,
       median(lag) AS median_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE overtaken) AS overtaken_updates
FROM updates
GROUP BY received_date
