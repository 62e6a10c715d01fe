-- Customers whose name or company name contains 'pharmacy - kenv' ignoring case.
SELECT customer_id, customer_name, company_name FROM accounts
WHERE contains(lower(customer_name), 'pharmacy - kenv') OR contains(lower(company_name), 'pharmacy - kenv')
