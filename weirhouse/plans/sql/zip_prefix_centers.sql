-- The median location and the most common state of each zip prefix.
WITH usable AS (
    SELECT DISTINCT zip_code_prefix, latitude, longitude, geo_state
    FROM shop_geolocation
    WHERE zip_code_prefix IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND NOT (latitude = 0 AND longitude = 0)
),
centers AS (
    SELECT zip_code_prefix, count(*) AS point_count,
           median(latitude) AS center_latitude, median(longitude) AS center_longitude
    FROM (SELECT DISTINCT zip_code_prefix, latitude, longitude FROM usable)
    GROUP BY zip_code_prefix
),
states AS (
    SELECT zip_code_prefix, geo_state
    FROM usable
    WHERE geo_state IS NOT NULL
    GROUP BY zip_code_prefix, geo_state
    QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, geo_state) = 1
)
SELECT * FROM centers LEFT JOIN states USING (zip_code_prefix)
