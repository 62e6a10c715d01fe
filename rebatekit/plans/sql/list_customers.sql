-- Customer ids and names.
SELECT customer_id, customer_name FROM accounts
