-- The profile of each column of the export.
WITH cells AS {{export_cells}},
parsed AS {{parsed_export}},
commonest AS (
    SELECT column_name, value AS top_value, count(*) AS top_count
    FROM cells WHERE value IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, top_value) = 1
)
SELECT column_name,
       (SELECT count(*) FROM invoice_export) AS row_count,
       (SELECT count(*) FROM invoice_export) - count(value) AS null_count,
       count(*) FILTER (trimmed = '') AS blank_count,
       count(value) - CASE column_name WHEN 'quantity' THEN (SELECT count(exact_quantity) FROM parsed)
                                       WHEN 'invoice_date' THEN (SELECT count(sold_at) FROM parsed)
                                       WHEN 'unit_price' THEN (SELECT count(exact_price) FROM parsed)
                                       WHEN 'customer_id' THEN (SELECT count(customer) FROM parsed) END
                                           AS unreadable_count,
       count(DISTINCT value) AS distinct_count,
       min(length(value))::INT AS min_length,
       max(length(value))::INT AS max_length,
       top_value, top_count
FROM {{export_columns}} LEFT JOIN cells USING (column_name) LEFT JOIN commonest USING (column_name)
GROUP BY column_name, top_value, top_count
