-- Ad-hoc rules newest first, then by id.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS BIGINT) AS position,
       id, product, quantity_to_qualify, data_fee, created_at, updated_at
FROM adhoc_rules
