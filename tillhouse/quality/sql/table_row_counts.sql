-- The rows of each core table.
SELECT 'staged_lines' AS table_name, count(*) AS row_count FROM staged_lines
UNION ALL SELECT 'fact_lines', count(*) FROM fact_lines
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'batch_log', count(*) FROM batch_log
UNION ALL SELECT 'dq_metrics', count(*) FROM dq_metrics
UNION ALL SELECT 'dq_quarantine', count(*) FROM dq_quarantine
