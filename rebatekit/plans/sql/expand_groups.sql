-- Group-flagged customers with their member names; an empty group gives one NULL member.
SELECT a.customer_id AS parent_customer_id, a.customer_name AS parent_name, l.member_name
FROM accounts a LEFT JOIN store_links l ON l.parent_customer_id = a.customer_id
WHERE a.is_group
