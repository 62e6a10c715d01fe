-- Targets whose customer name contains 'kiepvale' ignoring case.
SELECT id, customer_name, target, data_fee FROM fee_targets
WHERE contains(lower(customer_name), 'kiepvale')
