-- Delivery lines where any column's text contains 'kendorp' ignoring case.
SELECT transaction_number, delivered_qty, sep, transaction_date, transaction_type, invoice_number, customer_name, product, ssd_sra, supplier, line_total FROM delivery_ledger
WHERE contains(lower(CAST(transaction_number AS VARCHAR)), 'kendorp')
   OR contains(lower(CAST(delivered_qty AS VARCHAR)), 'kendorp')
   OR contains(lower(CAST(sep AS VARCHAR)), 'kendorp')
   OR contains(lower(strftime(transaction_date, '%Y-%m-%d')), 'kendorp')
   OR contains(lower(transaction_type), 'kendorp')
   OR contains(lower(invoice_number), 'kendorp')
   OR contains(lower(customer_name), 'kendorp')
   OR contains(lower(product), 'kendorp')
   OR contains(lower(ssd_sra), 'kendorp')
   OR contains(lower(supplier), 'kendorp')
   OR contains(lower(CAST(line_total AS VARCHAR)), 'kendorp')
