-- Every item of a delivered order with its time, states, category and value.
WITH delivered AS (
    SELECT order_id, min(order_purchase_timestamp) AS order_purchase_timestamp,
           min(customer_id) AS customer_id
    FROM shop_orders WHERE order_status = 'delivered' GROUP BY order_id
),
customers AS (
    SELECT customer_id, min(customer_state) AS customer_state
    FROM shop_customers GROUP BY customer_id
),
sellers AS (
    SELECT seller_id, min(seller_state) AS seller_state FROM shop_sellers GROUP BY seller_id
),
products AS (
    SELECT product_id, min(product_category_name) AS product_category_name
    FROM shop_products GROUP BY product_id
),
translations AS (
    SELECT product_category_name, min(category_name_english) AS english
    FROM shop_category_names GROUP BY product_category_name
)
SELECT order_id, order_item_id, product_id, seller_id, order_purchase_timestamp, customer_state,
       seller_state, coalesce(english, product_category_name) AS category,
       coalesce(price, 0) + coalesce(freight_value, 0) AS item_value
FROM shop_order_items
JOIN delivered USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN products USING (product_id)
LEFT JOIN translations USING (product_category_name)
