-- Valid sales by month, country and category, with every subtotal.
WITH sales AS (
    SELECT date_trunc('month', invoice_timestamp)::DATE AS sale_month, coalesce(country, 'Unknown') AS country,
           stock_code[:2] AS category_code, invoice_no, customer_key, quantity, line_total
    FROM fact_lines JOIN dim_product USING (product_key) JOIN dim_customer USING (customer_key)
    WHERE is_valid_sale
)
SELECT sale_month, country, category_code,
       count(DISTINCT invoice_no) AS order_count,
       count(DISTINCT customer_key) AS customer_count,
       sum(quantity)::BIGINT AS units,
       sum(line_total) AS revenue
FROM sales
GROUP BY CUBE (sale_month, country, category_code)
HAVING count(*) > 0
