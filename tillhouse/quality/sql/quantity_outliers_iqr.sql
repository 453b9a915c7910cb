-- The valid staged sales outside their product's interquartile fences.
WITH quartiles AS (
    SELECT stock_code,
           list(quantity ORDER BY quantity)[(count(*) + 3) // 4] AS q1,
           list(quantity ORDER BY quantity)[(3 * count(*) + 3) // 4] AS q3
    FROM staged_lines
    WHERE is_valid_sale
    GROUP BY 1
    HAVING count(*) >= 10
)
SELECT invoice_no, stock_code, invoice_date, quantity, q1, q3, if(quantity < q1, 'low', 'high') AS side
FROM staged_lines JOIN quartiles USING (stock_code)
WHERE is_valid_sale AND quantity NOT BETWEEN q1 - 1.5 * (q3::BIGINT - q1) AND q3 + 1.5 * (q3::BIGINT - q1)
