-- Each request's statuses after its latest valid decision per role (by decided_at, then decision_id).
WITH valid AS (
  SELECT request_id, role, decided_at, decision_id,
         CASE action WHEN 'approve' THEN 'Approved' ELSE 'Rejected' END AS status
  FROM approval_decisions
  WHERE role IN ('Manager', 'BrandManager', 'MarketingHead', 'HeadOfSales') AND action IN ('approve', 'reject')
),
latest AS (
  SELECT request_id, role, arg_max(status, (decided_at, decision_id)) AS status FROM valid GROUP BY 1, 2
)
SELECT r.request_id,
  coalesce((SELECT status FROM latest l WHERE l.request_id = r.request_id AND l.role = 'Manager'), r.manager_status) AS manager_status,
  coalesce((SELECT status FROM latest l WHERE l.request_id = r.request_id AND l.role = 'BrandManager'), r.brand_manager_status) AS brand_manager_status,
  coalesce((SELECT status FROM latest l WHERE l.request_id = r.request_id AND l.role = 'MarketingHead'), r.marketing_head_status) AS marketing_head_status,
  coalesce((SELECT status FROM latest l WHERE l.request_id = r.request_id AND l.role = 'HeadOfSales'), r.head_of_sales_status) AS head_of_sales_status
FROM fund_requests r
