-- The violations of each of the twelve checks.
WITH orphans AS {{fact_orphan_keys}},
checks(check_name, violations) AS (
    VALUES ('empty_tables', 4 - EXISTS(FROM staged_lines)::INT - EXISTS(FROM fact_lines)::INT
                              - EXISTS(FROM dim_product)::INT - EXISTS(FROM dim_customer)::INT),
           ('orphaned_products', (SELECT coalesce(sum(fact_rows), 0) FROM orphans WHERE dimension = 'product')),
           ('orphaned_customers', (SELECT coalesce(sum(fact_rows), 0) FROM orphans WHERE dimension = 'customer')),
           ('orphaned_dates', (SELECT coalesce(sum(fact_rows), 0) FROM orphans WHERE dimension = 'date')),
           ('null_invoice', (SELECT count(*) - count(invoice_no) FROM staged_lines)),
           ('null_stock_code', (SELECT count(*) - count(stock_code) FROM staged_lines)),
           ('null_quantity', (SELECT count(*) - count(quantity) FROM staged_lines)),
           ('null_price', (SELECT count(*) - count(unit_price) FROM staged_lines)),
           ('overlong_values', (SELECT count(*) FROM staged_lines
                                WHERE length(invoice_no) > 50 OR length(stock_code) > 50 OR length(country) > 100)),
           ('repeated_sales_ids', (SELECT count(*) - count(DISTINCT [sales_pk_id]) FROM fact_lines)),
           ('repeated_stock_codes', (SELECT count(*) - count(DISTINCT [stock_code]) FROM dim_product)),
           ('repeated_customer_ids', (SELECT count(*) - count(DISTINCT [customer_id]) FROM dim_customer))
)
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed FROM checks
