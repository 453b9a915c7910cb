-- The lag from invoice to staging per load day.
SELECT loaded_at::DATE AS load_date,
       count(*) AS line_count,
       count(*) FILTER (lag > 86400) AS late_lines,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_seconds,
       list(lag ORDER BY lag)[(count(*) * 95 + 99) // 100] AS p95_lag_seconds,
       max(lag) AS max_lag_seconds,
       max(invoice_date) AS newest_invoice
FROM (SELECT *, floor((epoch_us(loaded_at) - epoch_us(invoice_date)) * 0.000001)::BIGINT AS lag FROM staged_lines)
GROUP BY 1
