-- Mean freight per 250 km of distance between seller and customer.
WITH points AS (
    SELECT DISTINCT zip_code_prefix, latitude, longitude
    FROM shop_geolocation
    WHERE zip_code_prefix IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND NOT (latitude = 0 AND longitude = 0)
),
centers AS (
    SELECT zip_code_prefix, radians(median(latitude)) AS lat, radians(median(longitude)) AS lon
    FROM points GROUP BY ALL
),
accounts AS (SELECT order_id, min(customer_id) AS customer_id FROM shop_orders GROUP BY order_id),
customers AS (
    SELECT customer_id, min(customer_zip_code_prefix) AS destination
    FROM shop_customers GROUP BY ALL
),
sellers AS (SELECT seller_id, min(seller_zip_code_prefix) AS origin FROM shop_sellers GROUP BY ALL),
routes AS (
    SELECT freight_value,
           pow(sin((b.lat - a.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2) AS haversine,
           2 * 6371 * atan2(sqrt(haversine), sqrt(greatest(1 - haversine, 0))) AS km
    FROM shop_order_items
    LEFT JOIN accounts USING (order_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN centers a ON a.zip_code_prefix = origin
    LEFT JOIN centers b ON b.zip_code_prefix = destination
    WHERE freight_value >= 0
)
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS item_count,
       avg(freight_value) AS mean_freight, avg(km) AS mean_km
FROM routes
GROUP BY ALL
