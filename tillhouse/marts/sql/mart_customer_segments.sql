-- Every registered customer's valid sales and tier, as of 2012-01-01.
SELECT customer_key, customer_id, country,
       count(DISTINCT invoice_no) AS total_orders,
       sum(quantity)::BIGINT AS total_items_purchased,
       sum(line_total) AS lifetime_value,
       (round(sum(line_total) * 100 / count(*))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_order_line_value,
       min(invoice_timestamp) AS first_purchase_date,
       max(invoice_timestamp) AS last_purchase_date,
       date_diff('day', min(invoice_timestamp)::DATE, max(invoice_timestamp)::DATE)::INT AS customer_lifespan_days,
       count(DISTINCT product_key) AS unique_products_purchased,
       date_diff('day', max(invoice_timestamp)::DATE, DATE '2012-01-01')::INT AS recency_days,
       count(DISTINCT invoice_no) AS frequency,
       lifetime_value AS monetary_value,
       CASE WHEN lifetime_value >= 10000 THEN 'VIP' WHEN lifetime_value >= 5000 THEN 'Gold'
            WHEN lifetime_value >= 1000 THEN 'Silver' ELSE 'Bronze' END AS customer_tier
FROM fact_lines JOIN dim_customer USING (customer_key)
WHERE is_valid_sale AND NOT is_guest
GROUP BY 1, 2, 3
