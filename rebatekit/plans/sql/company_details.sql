-- Billing company 1.
SELECT * FROM company_profiles WHERE company_id = 1
