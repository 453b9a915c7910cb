-- All metrics per rule category.
SELECT rule_category, count(*) AS rules_executed,
       sum(rows_processed)::BIGINT AS total_rows_processed,
       sum(rows_quarantined)::BIGINT AS total_quarantined,
       sum(rows_dropped)::BIGINT AS total_dropped
FROM dq_metrics
GROUP BY 1
