-- What each load rule saw and removed, applying the rules one after another.
WITH judged AS {{parsed_export}},
dated_and_plausible AS (SELECT * FROM judged WHERE verdict IN ('missing_critical', 'passed')),
distinct_rows AS (SELECT DISTINCT * FROM dated_and_plausible),
steps(step, rule_name, removed) AS (
    VALUES (1, 'remove_unparseable_dates', (SELECT count(*) FROM judged WHERE verdict = 'unreadable_date')),
           (2, 'quarantine_suspicious_unit_price', (SELECT count(*) FROM judged WHERE verdict = 'suspicious_price')),
           (3, 'quarantine_zero_quantity', (SELECT count(*) FROM judged WHERE verdict = 'zero_quantity')),
           (4, 'quarantine_negative_unit_price', (SELECT count(*) FROM judged WHERE verdict = 'negative_price')),
           (5, 'remove_exact_duplicates',
            (SELECT count(*) FROM dated_and_plausible) - (SELECT count(*) FROM distinct_rows)),
           (6, 'remove_missing_critical', (SELECT count(*) FROM distinct_rows WHERE verdict = 'missing_critical'))
), cascaded AS (
    SELECT *, rule_name LIKE 'quarantine%' AS holds,
           ((SELECT count(*) FROM judged) - sum(removed) OVER (ORDER BY step))::BIGINT AS remaining
    FROM steps
)
SELECT rule_name,
       if(holds, 'anomaly_detection', 'data_integrity') AS rule_category,
       remaining + removed AS rows_processed,
       remaining AS rows_passed,
       if(holds, removed, 0) AS rows_quarantined,
       if(holds, 0, removed) AS rows_dropped
FROM cascaded
WHERE removed > 0
