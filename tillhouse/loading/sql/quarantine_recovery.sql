-- The outcome of re-pricing each quarantined row.
WITH invoice_export AS (
    SELECT quarantine_id::VARCHAR AS held_id, rule_name, COLUMNS('original_(.*)') AS "\1" FROM dq_quarantine
), tried AS (
    SELECT held.*, avg_unit_price,
           CASE WHEN rule_name NOT IN ('quarantine_suspicious_unit_price', 'quarantine_negative_unit_price')
                     THEN 'other_rule'
                WHEN t_invoice_no IS NULL OR t_stock_code IS NULL OR sold_at IS NULL OR units = 0 THEN 'incomplete'
                WHEN avg_unit_price IS NULL THEN 'no_price'
                ELSE 'recovered' END AS outcome,
           outcome = 'recovered' AS ok
    FROM {{parsed_export}} AS held
    LEFT JOIN dim_product ON dim_product.stock_code = upper(t_stock_code) AND avg_unit_price > 0
)
SELECT held_id::BIGINT AS quarantine_id,
       outcome,
       if(ok, upper(t_invoice_no), NULL) AS invoice_no,
       if(ok, upper(t_stock_code), NULL) AS stock_code,
       if(ok, sold_at, NULL) AS invoice_date,
       if(ok, units, NULL) AS quantity,
       if(ok, customer, NULL) AS customer_id,
       if(ok, avg_unit_price, NULL) AS unit_price,
       if(ok, units * avg_unit_price, NULL)::DECIMAL(18, 2) AS line_total
FROM tried
