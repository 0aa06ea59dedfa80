-- Each updated order's latest update, and all rows of the other orders.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       update_id, updated_at
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
UNION ALL
SELECT *, NULL, NULL FROM shop_orders ANTI JOIN order_updates USING (order_id)
