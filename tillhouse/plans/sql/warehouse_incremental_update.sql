-- The fact per month after merging staging.
SELECT date_trunc('month', invoice_timestamp)::DATE AS sale_month,
       count(sales_key) AS rows_before,
       count(*) - rows_before AS rows_added,
       sum(line_total) AS total_revenue,
       count(DISTINCT customer_key) AS unique_customers
FROM {{updated_fact}}
GROUP BY 1
