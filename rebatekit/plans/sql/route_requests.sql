-- Notifications after each submission and each valid decision.
SELECT request_id, 'submission' AS event, CAST(NULL AS BIGINT) AS decision_id, CAST(NULL AS VARCHAR) AS from_role,
       CAST(NULL AS VARCHAR) AS status, 'Manager' AS to_role
FROM fund_requests
UNION ALL
SELECT * FROM (
  SELECT request_id, 'decision', decision_id, role,
    CASE action WHEN 'approve' THEN 'Approved' ELSE 'Rejected' END,
    CASE role WHEN 'Manager' THEN 'BrandManager' WHEN 'BrandManager' THEN 'MarketingHead'
              WHEN 'MarketingHead' THEN 'HeadOfSales'
              ELSE CASE WHEN action = 'approve' THEN 'finance' END END AS to_role
  FROM approval_decisions
  WHERE role IN ('Manager', 'BrandManager', 'MarketingHead', 'HeadOfSales') AND action IN ('approve', 'reject')
) WHERE to_role IS NOT NULL
