-- The customers whose stored orders, revenue or last purchase differ from the fact's valid sales.
WITH actual AS (
    SELECT customer_key, count(DISTINCT invoice_no) AS orders, sum(line_total) AS revenue,
           max(invoice_timestamp) AS latest
    FROM fact_lines WHERE is_valid_sale GROUP BY 1
)
SELECT customer_key, customer_id,
       total_orders AS stored_orders, coalesce(orders, 0) AS actual_orders,
       total_revenue::DECIMAL(38, 2) AS stored_revenue, coalesce(revenue, 0) AS actual_revenue,
       last_purchase_date AS stored_last_purchase, latest::DATE AS actual_last_purchase
FROM dim_customer LEFT JOIN actual USING (customer_key)
WHERE coalesce(stored_orders, 0) <> actual_orders
   OR coalesce(stored_revenue, 0) <> actual_revenue
   OR stored_last_purchase IS DISTINCT FROM actual_last_purchase
