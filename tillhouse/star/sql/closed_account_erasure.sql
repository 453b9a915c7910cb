-- The fact per month once the sales of closed accounts count as guest sales.
WITH marked AS (
    SELECT *, customer_key IN (SELECT customer_key FROM dim_customer WHERE NOT is_active AND NOT is_guest) AS is_closed
    FROM fact_lines
)
SELECT date_trunc('month', invoice_timestamp)::DATE AS sale_month,
       count(*) AS row_count,
       count(*) FILTER (is_closed) AS rows_changed,
       count(*) FILTER (is_closed OR is_guest_purchase) AS guest_rows,
       count(DISTINCT if(is_closed, (SELECT min(customer_key) FROM dim_customer WHERE is_guest), customer_key))
           AS unique_customers,
       sum(line_total) AS revenue
FROM marked
GROUP BY 1
