-- The rows in each month of the fact. Numbers and sizes of files are not stated here.
SELECT date_trunc('month', invoice_timestamp)::DATE AS sale_month, count(*) AS row_count FROM fact_lines GROUP BY 1
