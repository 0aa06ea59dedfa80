-- Delivered order rows with their month and year of purchase.
SELECT order_id, customer_id, order_purchase_timestamp,
       strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month,
       year(order_purchase_timestamp)::INT AS purchase_year
FROM shop_orders
WHERE order_status = 'delivered'
