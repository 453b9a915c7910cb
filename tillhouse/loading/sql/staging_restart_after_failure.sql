-- The lines that a restart keeps, removes and adds, per month.
WITH lines AS (
    SELECT invoice_date, line_total, if(status = 'SUCCESS', 'kept', 'removed') AS fate
    FROM staged_lines LEFT JOIN batch_log USING (batch_id)
    UNION ALL
    SELECT invoice_date, line_total, 'added' FROM {{staging_incremental_load}}
)
SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       count(*) FILTER (fate = 'removed') AS removed_rows,
       count(*) FILTER (fate = 'added') AS added_rows,
       coalesce(sum(line_total) FILTER (fate <> 'removed'), 0) AS staged_total
FROM lines
GROUP BY 1
