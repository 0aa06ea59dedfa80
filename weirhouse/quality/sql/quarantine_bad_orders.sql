-- Every order row with what is wrong with it.
WITH judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'repeated_id' END,
        CASE WHEN order_status NOT IN
            ('delivered', 'invoiced', 'shipped', 'processing', 'unavailable', 'canceled', 'created',
             'approved')
            THEN 'invalid_status' END,
        CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers)
            THEN 'unknown_customer' END,
        CASE WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time' END) AS reasons
    FROM shop_orders
)
SELECT order_id, customer_id, order_status,
       if(reasons = '', 'accepted', 'quarantined') AS destination, reasons
FROM judged
