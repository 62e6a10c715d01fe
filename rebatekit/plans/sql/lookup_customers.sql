-- The lowest-id customer for each distinct target name.
WITH req AS (SELECT DISTINCT customer_name AS requested_name FROM fee_targets WHERE customer_name IS NOT NULL),
firsts AS (
  SELECT lower(rtrim(customer_name)) AS k, arg_min(customer_id, customer_id) AS customer_id
  FROM accounts GROUP BY 1
)
SELECT r.requested_name, a.customer_id, a.customer_name, a.company_name, a.rep_name
FROM req r JOIN firsts f ON f.k = lower(rtrim(r.requested_name))
JOIN accounts a ON a.customer_id = f.customer_id
