-- The quarantine per reason.
SELECT dq_reason, count(*) AS record_count, count(DISTINCT batch_id) AS batch_count,
       min(quarantined_at) AS first_quarantined, max(quarantined_at) AS last_quarantined
FROM dq_quarantine
GROUP BY 1
