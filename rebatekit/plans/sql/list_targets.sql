-- Customer targets.
SELECT id, customer_name, target, data_fee FROM fee_targets
