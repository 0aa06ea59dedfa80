-- Review scores by how late the order arrived.
WITH latest AS (
    SELECT order_id, review_score
    FROM shop_reviews
    WHERE review_score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_score) = 1
),
delays AS (
    SELECT order_id,
           min(order_delivered_customer_date)::DATE - min(order_estimated_delivery_date)::DATE
               AS delay
    FROM shop_orders GROUP BY order_id
)
SELECT CASE WHEN delay IS NULL THEN 'unknown' WHEN delay >= 8 THEN 'late_8_plus'
            WHEN delay >= 4 THEN 'late_4_7' WHEN delay >= 1 THEN 'late_1_3' ELSE 'on_time' END
                AS delay_band,
       count(*) AS order_count, avg(review_score) AS mean_score,
       avg((review_score <= 2)::INT) AS low_score_share
FROM latest JOIN delays USING (order_id)
GROUP BY ALL
