-- Customers enrolled in at least one fee scheme.
SELECT customer_id, customer_name, target_based, tier_based, adhoc_based, is_group, rep_name
FROM accounts
WHERE coalesce(target_based, false) OR coalesce(tier_based, false) OR coalesce(adhoc_based, false)
