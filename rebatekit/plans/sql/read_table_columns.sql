-- Request id, customer and creation time of every stored fund request.
SELECT request_id, customer_name, created_at FROM fund_requests
