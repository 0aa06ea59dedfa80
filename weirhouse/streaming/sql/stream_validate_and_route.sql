-- Where each update belongs, and why.
WITH judged AS (
    SELECT DISTINCT update_id, order_id, updated_at, CASE
        WHEN order_status NOT IN
            ('delivered', 'invoiced', 'shipped', 'processing', 'unavailable', 'canceled', 'created',
             'approved')
            THEN 'invalid_status'
        WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers)
            THEN 'unknown_customer'
        WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time' END AS reason
    FROM order_updates
)
SELECT update_id, order_id, updated_at,
       if(reason IS NULL, 'accepted', 'quarantined') AS destination, reason
FROM judged
