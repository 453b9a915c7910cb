-- The ten latest fact lines that have both dimension rows.
SELECT sales_key, invoice_no, invoice_timestamp, dayname(invoice_timestamp) AS day_name, description AS product,
       country,
       quantity, unit_price, line_total, is_valid_sale
FROM fact_lines JOIN dim_product USING (product_key) JOIN dim_customer USING (customer_key)
ORDER BY invoice_timestamp DESC, sales_key DESC
LIMIT 10
