-- Delivered order rows joined to their customer rows.
SELECT order_id, customer_id, order_purchase_timestamp, customer_unique_id, customer_state
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE order_status = 'delivered'
