-- The clean lines up to the watermark whose sale is neither in the fact nor in a successful batch.
WITH loaded AS (
    WITH staged_lines AS (FROM staged_lines SEMI JOIN (FROM batch_log WHERE status = 'SUCCESS') USING (batch_id))
    SELECT sales_pk_id FROM {{staged_sales}} UNION ALL SELECT sales_pk_id FROM fact_lines
), late AS (
    SELECT *, md5(concat_ws('|', lower(trim(invoice_no, ' ')), lower(trim(stock_code, ' ')),
                            strftime(invoice_date, '%Y-%m-%d %H:%M:%S'), quantity, unit_price)) AS sales_pk_id
    FROM {{staging_full_load}}
    WHERE invoice_date <= {{staging_watermark}}
)
SELECT * FROM late ANTI JOIN loaded USING (sales_pk_id)
