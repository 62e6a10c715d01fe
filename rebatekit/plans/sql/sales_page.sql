-- Page 3 of 20 delivery lines in full column order.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY transaction_number ASC NULLS FIRST, delivered_qty ASC NULLS FIRST, sep ASC NULLS FIRST, transaction_date ASC NULLS FIRST, transaction_type ASC NULLS FIRST, invoice_number ASC NULLS FIRST, customer_name ASC NULLS FIRST, product ASC NULLS FIRST, ssd_sra ASC NULLS FIRST, supplier ASC NULLS FIRST, line_total ASC NULLS FIRST) AS BIGINT) AS position, transaction_number, delivered_qty, sep, transaction_date, transaction_type, invoice_number, customer_name, product, ssd_sra, supplier, line_total
  FROM delivery_ledger
) WHERE position BETWEEN 41 AND 60
