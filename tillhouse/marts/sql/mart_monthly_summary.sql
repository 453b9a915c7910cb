-- All fact rows per calendar month.
SELECT year(invoice_timestamp)::INT AS year,
       month(invoice_timestamp)::INT AS month,
       monthname(invoice_timestamp) AS month_name,
       count(DISTINCT invoice_no) AS total_orders,
       count(*) AS total_line_items,
       sum(quantity)::BIGINT AS total_units_sold,
       sum(line_total) AS total_revenue,
       (round(sum(line_total) * 100 / count(*))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_line_value,
       (round(sum(unit_price) * 100 / count(*))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_unit_price,
       count(DISTINCT customer_key) AS unique_customers,
       count(DISTINCT product_key) AS unique_products,
       coalesce(sum(line_total) FILTER (is_valid_sale), 0) AS valid_sales_revenue,
       coalesce(sum(line_total) FILTER (is_cancellation), 0) AS cancelled_revenue,
       count(*) FILTER (is_return) AS return_count
FROM fact_lines
GROUP BY 1, 2, 3
