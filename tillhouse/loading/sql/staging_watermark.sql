-- The latest invoice time that a successful load has staged.
SELECT max(invoice_date) AS watermark
FROM staged_lines
WHERE batch_id IN (SELECT batch_id FROM batch_log WHERE status = 'SUCCESS')
