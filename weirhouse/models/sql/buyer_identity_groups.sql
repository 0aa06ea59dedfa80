-- Buyers merged through any chain of shared accounts.
WITH RECURSIVE accounts AS (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers),
links AS (
    SELECT DISTINCT a.customer_unique_id AS one, b.customer_unique_id AS other
    FROM accounts a JOIN accounts b USING (customer_id)
),
reached (customer_unique_id, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT reached.customer_unique_id, links.other
    FROM reached JOIN links ON links.one = reached.other
),
identities AS (SELECT customer_unique_id, min(other) AS identity_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT identity_id, count(DISTINCT customer_unique_id) AS buyer_count,
           count(DISTINCT customer_id) AS account_count
    FROM identities JOIN accounts USING (customer_unique_id)
    GROUP BY identity_id
)
SELECT customer_unique_id, identity_id, buyer_count, account_count
FROM identities JOIN sizes USING (identity_id)
