-- The five latest load runs.
SELECT batch_id, (row_number() OVER (ORDER BY batch_start DESC, batch_id DESC))::INT AS recency_rank,
       * EXCLUDE (batch_id, execution_duration_seconds)
FROM batch_log
QUALIFY recency_rank <= 5
