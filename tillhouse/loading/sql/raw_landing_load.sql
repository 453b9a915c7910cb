-- The export's distinct rows that aren't empty, with blanks as nulls.
WITH blanked AS (
    SELECT if(regexp_full_match(COLUMNS('(.*)'), '[\s\v\x{85}\p{Z}]*'), NULL, COLUMNS('(.*)')) AS "\1"
    FROM invoice_export
)
SELECT DISTINCT * FROM blanked
WHERE coalesce(invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
               country) IS NOT NULL
