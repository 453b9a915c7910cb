-- A full load in one row.
WITH counted AS (
    SELECT (SELECT count(*) FROM invoice_export) AS rows_extracted,
           count(*) AS rows_loaded,
           (SELECT count(*) FROM {{parsed_export}} WHERE is_quarantined) AS rows_quarantined,
           count(*) FILTER (is_valid_sale) AS valid_sales,
           count(*) FILTER (is_cancellation) AS cancellations,
           count(*) FILTER (is_adjustment) AS adjustments,
           count(*) FILTER (is_guest_purchase) AS guest_purchases,
           count(*) FILTER (is_return) AS return_lines,
           coalesce(sum(line_total) FILTER (is_valid_sale), 0) AS valid_revenue
    FROM {{staging_full_load}}
)
SELECT rows_extracted, rows_loaded, rows_quarantined,
       rows_extracted - rows_loaded - rows_quarantined AS rows_dropped,
       (round(10000 * rows_loaded / nullif(rows_extracted, 0))::INT * 0.01)::DECIMAL(5, 2) AS retention_pct,
       valid_sales, cancellations, adjustments, guest_purchases, return_lines, valid_revenue
FROM counted
