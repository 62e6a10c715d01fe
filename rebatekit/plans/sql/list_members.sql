-- Member names of every group-flagged customer.
SELECT l.parent_customer_id, l.member_name FROM store_links l
WHERE l.parent_customer_id IN (SELECT customer_id FROM accounts WHERE is_group)
