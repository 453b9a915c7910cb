-- The sales appended when all staged lines arrive in one micro-batch.
SELECT sales_pk_id, product_key, customer_key, date_key, invoice_timestamp, quantity, unit_price, line_total
FROM {{appended_sales}}
