-- Each registered customer's history before 2010-12-01, and whether the next 90 days had no sale.
WITH sales AS (FROM fact_lines WHERE is_valid_sale)
SELECT customer_key,
       (DATE '2010-12-01' - max(invoice_timestamp)::DATE)::INT AS recency_days,
       (DATE '2010-12-01' - min(invoice_timestamp)::DATE)::INT AS tenure_days,
       count(DISTINCT invoice_no) AS order_count,
       count(DISTINCT product_key) AS product_count,
       sum(line_total) AS revenue,
       count(DISTINCT invoice_no) FILTER (invoice_timestamp >= '2010-09-02') AS orders_last_90_days,
       (SELECT count(*) FROM fact_lines AS line
        WHERE line.customer_key = sales.customer_key AND line.is_return AND line.invoice_timestamp < '2010-12-01')
            AS return_lines,
       customer_key NOT IN (SELECT customer_key FROM sales
                            WHERE invoice_timestamp >= '2010-12-01' AND invoice_timestamp < '2011-03-01') AS churned
FROM sales
WHERE invoice_timestamp < '2010-12-01' AND customer_key IN (SELECT customer_key FROM dim_customer WHERE NOT is_guest)
GROUP BY customer_key
