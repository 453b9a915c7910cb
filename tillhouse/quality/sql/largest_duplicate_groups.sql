-- The five sales with the most copies in staging.
SELECT invoice_no, stock_code, invoice_date, quantity, unit_price, duplicate_count
FROM {{staging_duplicate_groups}}
ORDER BY duplicate_count DESC, invoice_no, stock_code, invoice_date, quantity, unit_price
LIMIT 5
