-- Every decision with whether role and action are exactly valid, and the status it sets.
SELECT decision_id, decided_at, request_id, role, action,
  coalesce(role IN ('Manager', 'BrandManager', 'MarketingHead', 'HeadOfSales') AND action IN ('approve', 'reject'), false) AS valid,
  CASE WHEN role IN ('Manager', 'BrandManager', 'MarketingHead', 'HeadOfSales') AND action = 'approve' THEN 'Approved'
       WHEN role IN ('Manager', 'BrandManager', 'MarketingHead', 'HeadOfSales') AND action = 'reject' THEN 'Rejected' END AS status
FROM approval_decisions
