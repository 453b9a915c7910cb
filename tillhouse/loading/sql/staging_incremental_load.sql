-- The clean lines later than the watermark.
SELECT * FROM {{staging_full_load}} WHERE invoice_date > coalesce({{staging_watermark}}, '-infinity')
