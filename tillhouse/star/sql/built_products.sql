-- The product dimension built from staging, without its surrogate key.
SELECT stock_code,
       max(description) AS description,
       (round(sum(unit_price) * 100 / count(*))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_unit_price,
       min(unit_price) AS min_unit_price,
       max(unit_price) AS max_unit_price,
       min(invoice_date)::DATE AS first_seen_date,
       max(invoice_date)::DATE AS last_seen_date,
       count(*) AS total_transactions,
       true AS is_active,
       md5(lower(trim(stock_code, ' ')) || '|invoices') AS product_pk_id
FROM staged_lines
WHERE is_valid_sale
GROUP BY stock_code
