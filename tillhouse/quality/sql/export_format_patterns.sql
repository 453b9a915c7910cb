-- The character patterns of invoice numbers, stock codes and dates.
SELECT column_name,
       regexp_replace(regexp_replace(trimmed, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS pattern,
       count(*) AS row_count,
       min(trimmed) AS example,
       count(*) * 100 < sum(count(*)) OVER (PARTITION BY column_name) AS is_rare
FROM {{export_cells}}
WHERE column_name IN ('invoice_no', 'stock_code', 'invoice_date') AND value IS NOT NULL
GROUP BY 1, 2
