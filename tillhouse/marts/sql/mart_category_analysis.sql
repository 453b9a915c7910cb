-- Valid sales per product category.
SELECT stock_code[:2] AS category_code,
       count(DISTINCT product_key) AS product_count,
       sum(quantity)::BIGINT AS total_units_sold,
       sum(line_total) AS total_revenue,
       (round(sum(unit_price) * 100 / count(*))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_price,
       count(DISTINCT invoice_no) AS order_count,
       count(DISTINCT customer_key) AS unique_customers
FROM fact_lines JOIN dim_product USING (product_key)
WHERE is_valid_sale
GROUP BY 1
