-- Account records of every group member, matched by name.
SELECT l.parent_customer_id, a.customer_id, a.customer_name, a.company_name, a.telephone_number, a.rep_name
FROM store_links l JOIN accounts a ON lower(rtrim(a.customer_name)) = lower(rtrim(l.member_name))
WHERE l.parent_customer_id IN (SELECT customer_id FROM accounts WHERE is_group)
