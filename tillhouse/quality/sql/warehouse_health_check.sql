-- The warehouse in one row.
SELECT (SELECT count(*) FROM staged_lines) AS staging_rows,
       count(*) AS fact_rows,
       (SELECT count(*) FROM dim_product) AS product_rows,
       (SELECT count(*) FROM dim_customer) AS customer_rows,
       count(DISTINCT date_trunc('month', invoice_timestamp)) AS fact_months,
       min(invoice_timestamp)::DATE || ' to ' || max(invoice_timestamp)::DATE AS date_range,
       (SELECT min(first_seen_date) FROM dim_product) AS earliest_product,
       (SELECT max(last_seen_date) FROM dim_product) AS latest_product,
       (SELECT count(*) FROM dim_customer WHERE is_guest) AS guest_records,
       (SELECT count(*) FROM dim_customer WHERE NOT is_guest) AS registered_customers,
       (SELECT sum(total_revenue) FROM dim_customer) AS customer_revenue
FROM fact_lines
