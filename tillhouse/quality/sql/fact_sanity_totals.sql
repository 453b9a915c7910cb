-- Control totals of the fact.
SELECT count(*) AS total_records,
       count(DISTINCT sales_pk_id) AS unique_sales,
       count(DISTINCT invoice_no) AS unique_invoices,
       count(*) FILTER (is_valid_sale) AS valid_sales,
       min(invoice_timestamp) AS earliest_date,
       max(invoice_timestamp) AS latest_date,
       sum(line_total) AS total_revenue,
       sum(if(is_valid_sale, line_total, 0)) AS valid_revenue,
       avg(line_total) AS avg_transaction_value
FROM fact_lines
