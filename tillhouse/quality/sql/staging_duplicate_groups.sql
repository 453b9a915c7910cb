-- The sales that staging holds more than once.
SELECT invoice_no, stock_code, invoice_date, quantity, unit_price,
       count(*) AS duplicate_count,
       count(DISTINCT batch_id) AS batch_count,
       count(DISTINCT [customer_id]) AS customer_count,
       count(DISTINCT description) AS description_count
FROM staged_lines
GROUP BY ALL
HAVING duplicate_count > 1
