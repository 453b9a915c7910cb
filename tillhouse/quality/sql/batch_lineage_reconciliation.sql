-- The batches whose log entry disagrees with the stored rows.
WITH loaded AS (SELECT batch_id FROM staged_lines UNION ALL SELECT batch_id FROM fact_lines),
batches AS (
    SELECT batch_id,
           (SELECT count(*) FROM loaded WHERE loaded.batch_id = known.batch_id) AS found_loaded,
           (SELECT count(*) FROM dq_quarantine AS held WHERE held.batch_id = known.batch_id) AS found_quarantined
    FROM (FROM loaded UNION SELECT batch_id FROM dq_quarantine UNION SELECT batch_id FROM batch_log) AS known
)
SELECT batch_id,
       CASE WHEN status IS NULL THEN 'not_logged'
            WHEN status <> 'SUCCESS' AND (found_loaded > 0 OR found_quarantined > 0) THEN 'leftover_rows'
            WHEN coalesce(rows_loaded_staging, 0) <> found_loaded OR coalesce(rows_quarantined, 0) <> found_quarantined
                 THEN 'count_mismatch' END AS problem,
       status, rows_loaded_staging AS logged_loaded, found_loaded, rows_quarantined AS logged_quarantined,
       found_quarantined
FROM batches LEFT JOIN batch_log USING (batch_id)
WHERE problem IS NOT NULL
