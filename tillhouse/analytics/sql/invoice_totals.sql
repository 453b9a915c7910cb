-- The fact per invoice.
SELECT invoice_no,
       min(invoice_timestamp) AS invoice_timestamp,
       first(customer_key ORDER BY fact_lines.invoice_timestamp, sales_key) AS customer_key,
       count(*) AS line_count,
       count(DISTINCT product_key) AS product_count,
       sum(quantity)::BIGINT AS units,
       sum(line_total) AS invoice_total,
       coalesce(sum(line_total) FILTER (is_valid_sale), 0) AS valid_total,
       bool_or(is_cancellation) AS is_cancellation
FROM fact_lines
GROUP BY 1
