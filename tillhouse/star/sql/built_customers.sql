-- The customer dimension built from staging, without its surrogate key.
SELECT customer_id,
       max(country) AS country,
       false AS is_guest,
       min(invoice_date)::DATE AS first_purchase_date,
       max(invoice_date)::DATE AS last_purchase_date,
       count(DISTINCT invoice_no) AS total_orders,
       sum(line_total) AS total_revenue,
       true AS is_active,
       md5(customer_id || '|invoices') AS customer_pk_id
FROM staged_lines
WHERE is_valid_sale AND customer_id IS NOT NULL
GROUP BY customer_id
UNION ALL
SELECT NULL, 'MULTIPLE', true, min(invoice_date)::DATE, max(invoice_date)::DATE, count(DISTINCT invoice_no),
       sum(line_total), true, md5('GUEST|invoices')
FROM staged_lines
WHERE is_valid_sale AND customer_id IS NULL
