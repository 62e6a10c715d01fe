-- The lowest parent id listing each store name seen on delivery lines.
WITH req AS (SELECT DISTINCT customer_name AS requested_name FROM delivery_ledger WHERE customer_name IS NOT NULL)
SELECT r.requested_name, min(l.parent_customer_id) AS parent_customer_id
FROM req r JOIN store_links l ON lower(rtrim(l.member_name)) = lower(rtrim(r.requested_name))
GROUP BY r.requested_name
