-- The metrics since seven days before 2011-07-01.
SELECT metric_id, row_number() OVER (ORDER BY execution_timestamp DESC, metric_id DESC) AS recency_rank,
       batch_id, rule_category, rule_name, rows_processed, rows_passed, rows_quarantined, rows_dropped,
       execution_timestamp
FROM dq_metrics
WHERE execution_timestamp > '2011-06-24'
