-- Requests newest first (NULL times last, then by id) with blank statuses shown as Pending.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, request_id) AS BIGINT) AS position,
  request_id, customer_name, request_date, amount_requested,
  CASE WHEN coalesce(manager_status, '') = '' THEN 'Pending' ELSE manager_status END AS manager_status,
  CASE WHEN coalesce(brand_manager_status, '') = '' THEN 'Pending' ELSE brand_manager_status END AS brand_manager_status,
  CASE WHEN coalesce(marketing_head_status, '') = '' THEN 'Pending' ELSE marketing_head_status END AS marketing_head_status,
  CASE WHEN coalesce(head_of_sales_status, '') = '' THEN 'Pending' ELSE head_of_sales_status END AS head_of_sales_status,
  created_at
FROM fund_requests
