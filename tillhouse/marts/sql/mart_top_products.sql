-- The 1000 products with the highest revenue.
SELECT product_key, stock_code, description,
       count(DISTINCT invoice_no) AS order_count,
       sum(quantity)::BIGINT AS total_quantity_sold,
       sum(line_total) AS total_revenue,
       (round(sum(unit_price) * 100 / count(*))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_selling_price,
       min(invoice_timestamp) AS first_sale_date,
       max(invoice_timestamp) AS last_sale_date,
       count(DISTINCT customer_key) AS unique_customers
FROM fact_lines JOIN dim_product USING (product_key)
WHERE is_valid_sale
GROUP BY 1, 2, 3
ORDER BY total_revenue DESC, stock_code
LIMIT 1000
