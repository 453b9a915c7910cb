-- Valid sales per customer country.
SELECT country,
       count(DISTINCT customer_key) AS customer_count,
       count(DISTINCT invoice_no) AS order_count,
       sum(quantity)::BIGINT AS units_sold,
       sum(line_total) AS total_revenue,
       (round(sum(line_total) * 100 / count(*))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_line_value,
       (round(sum(line_total) * 100 / customer_count)::BIGINT * 0.01)::DECIMAL(38, 2) AS revenue_per_customer,
       min(invoice_timestamp) AS first_order_date,
       max(invoice_timestamp) AS last_order_date,
       count(DISTINCT product_key) AS unique_products_sold
FROM fact_lines JOIN dim_customer USING (customer_key)
WHERE is_valid_sale AND country IS NOT NULL
GROUP BY 1
