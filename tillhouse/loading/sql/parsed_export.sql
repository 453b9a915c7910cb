-- Every export row with the values read from its texts, and the first load rule that it breaks alone.
WITH trimmed AS (
    SELECT *, regexp_replace(COLUMNS('(.*)'), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS "t_\1"
    FROM invoice_export
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(t_invoice_date, '\d{1,2}/\d{1,2}/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
                     AND t_invoice_date NOT LIKE '%/0000 %'
                THEN try_strptime(t_invoice_date, '%m/%d/%Y %H:%M') END AS sold_at,
           CASE WHEN regexp_full_match(t_quantity, '[+-]?\d{1,7}(\.\d{1,9})?')
                THEN t_quantity::DECIMAL(16, 9) END AS exact_quantity,
           CASE WHEN regexp_full_match(t_unit_price, '[+-]?\d{1,7}(\.\d{1,9})?')
                THEN t_unit_price::DECIMAL(16, 9) END AS exact_price,
           CASE WHEN regexp_full_match(t_customer_id, '\d{1,18}(\.0)?')
                THEN split_part(t_customer_id, '.', 1)::BIGINT END AS customer,
           coalesce(trunc(exact_quantity), 0)::INT AS units,
           coalesce(exact_price, 0)::DECIMAL(28, 9) AS price
    FROM trimmed
)
SELECT *,
       CASE WHEN sold_at IS NULL THEN 'unreadable_date'
            WHEN price > 10000 AND abs(units) < 100 THEN 'suspicious_price'
            WHEN units = 0 THEN 'zero_quantity'
            WHEN price < 0 THEN 'negative_price'
            WHEN invoice_no IS NULL OR stock_code IS NULL THEN 'missing_critical'
            ELSE 'passed' END AS verdict,
       verdict IN ('suspicious_price', 'zero_quantity', 'negative_price') AS is_quarantined
FROM parsed
