-- Each table's rows against its distinct business keys.
WITH keys AS (
    SELECT 'staged_lines' AS table_name,
           to_json((invoice_no, stock_code, invoice_date, quantity, unit_price))::VARCHAR AS key
    FROM staged_lines
    UNION ALL SELECT 'fact_lines', sales_pk_id FROM fact_lines
    UNION ALL SELECT 'dim_product', stock_code FROM dim_product
    UNION ALL SELECT 'dim_customer', customer_id::VARCHAR FROM dim_customer
)
SELECT table_name, count(keys.table_name) AS total_rows, count(DISTINCT key) AS unique_rows,
       total_rows - unique_rows AS duplicates
FROM (VALUES ('staged_lines'), ('fact_lines'), ('dim_product'), ('dim_customer')) AS tables(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY 1
