-- Memberships with the parent's name; unknown parents drop out.
SELECT l.parent_customer_id, a.customer_name AS parent_name, l.member_name
FROM store_links l JOIN accounts a ON a.customer_id = l.parent_customer_id
