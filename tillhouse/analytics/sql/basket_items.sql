-- The distinct stock codes validly sold on each invoice.
SELECT DISTINCT invoice_no, stock_code AS code FROM fact_lines JOIN dim_product USING (product_key) WHERE is_valid_sale
