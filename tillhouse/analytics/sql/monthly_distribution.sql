-- Rows and revenue per month of the fact.
SELECT date_trunc('month', invoice_timestamp)::DATE AS sale_month,
       count(*) AS transactions,
       count(DISTINCT invoice_no) AS order_count,
       sum(line_total) AS total_revenue,
       avg(line_total) AS avg_transaction,
       count(*) / (SELECT count(*) FROM fact_lines) AS row_share
FROM fact_lines
GROUP BY 1
