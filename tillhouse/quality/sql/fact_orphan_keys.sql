-- The fact's keys without a dimension row.
WITH declared_days AS (
    SELECT strftime(day, '%Y%m%d')::INT AS date_key
    FROM generate_series(DATE '2009-12-01', DATE '2011-12-31', INTERVAL 1 DAY) AS days(day)
), orphans AS (
    SELECT 'product' AS dimension, product_key AS missing_key, *
    FROM fact_lines ANTI JOIN dim_product USING (product_key)
    UNION ALL SELECT 'customer', customer_key, * FROM fact_lines ANTI JOIN dim_customer USING (customer_key)
    UNION ALL SELECT 'date', date_key, * FROM fact_lines ANTI JOIN declared_days USING (date_key)
)
SELECT dimension, missing_key, count(*) AS fact_rows, sum(line_total) AS revenue, min(invoice_timestamp) AS first_seen
FROM orphans
GROUP BY 1, 2
