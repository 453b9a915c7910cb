-- The rule and raw texts of each row held back. The wording of reason and JSON is not stated here.
SELECT 'quarantine_' || replace(verdict, '_price', '_unit_price') AS rule_name,
       invoice_no AS original_invoice_no,
       stock_code AS original_stock_code,
       description AS original_description,
       quantity AS original_quantity,
       invoice_date AS original_invoice_date,
       unit_price AS original_unit_price,
       customer_id AS original_customer_id,
       country AS original_country
FROM {{parsed_export}}
WHERE is_quarantined
