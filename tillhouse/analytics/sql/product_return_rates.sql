-- Each product's returns against its sales.
SELECT product_key, stock_code,
       sum(if(is_valid_sale, quantity, 0))::BIGINT AS units_sold,
       sum(if(is_valid_sale, line_total, 0)) AS gross_revenue,
       -sum(if(is_return, quantity, 0))::BIGINT AS units_returned,
       -sum(if(is_return, line_total, 0)) AS returned_value,
       gross_revenue - returned_value AS net_revenue,
       units_returned / nullif(units_sold, 0) AS return_rate,
       count(DISTINCT customer_key) FILTER (is_return) AS returning_customers
FROM fact_lines JOIN dim_product USING (product_key)
WHERE is_valid_sale OR is_return
GROUP BY 1, 2
