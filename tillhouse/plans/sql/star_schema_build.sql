-- The rows and revenue of every table in a star schema built from staging.
WITH dim_product AS (SELECT *, stock_code AS product_key FROM {{built_products}}),
     dim_customer AS (SELECT *, coalesce(customer_id::VARCHAR, 'guest') AS customer_key FROM {{built_customers}}),
     fact_lines AS {{built_fact}}
SELECT * FROM {{mart_totals}}
UNION ALL SELECT 'dim_date', count(*), NULL FROM {{dim_date_build}}
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_customer', count(*), sum(total_revenue) FROM dim_customer
UNION ALL SELECT 'fact_lines', count(*), sum(line_total) FROM fact_lines
