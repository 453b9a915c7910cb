-- Each rule's daily failure rate against that of the 28 days before.
WITH days AS (
    SELECT rule_name, execution_timestamp::DATE AS run_date, sum(rows_processed) AS seen,
           sum(rows_quarantined + rows_dropped) AS failed
    FROM dq_metrics
    GROUP BY 1, 2
), compared AS (
    SELECT today.*, sum(earlier.seen) AS usual_seen, sum(earlier.failed) AS usual_failed
    FROM days AS today
    LEFT JOIN days AS earlier
        ON earlier.rule_name = today.rule_name AND today.run_date - earlier.run_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT rule_name, run_date, seen::BIGINT AS rows_processed, failed::BIGINT AS rows_failed,
       if(seen > 0, failed / seen, NULL) AS failure_rate,
       if(usual_seen > 0, usual_failed / usual_seen, NULL) AS baseline_rate,
       failure_rate IS NOT NULL AND baseline_rate IS NOT NULL AND failed * usual_seen > 3 * usual_failed * seen
           AS is_alert
FROM compared
