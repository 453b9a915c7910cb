-- For each product sold before the cutoff, its units in the 28 days before and after it.
SELECT product_key,
       coalesce(sum(quantity) FILTER (day BETWEEN -28 AND -1), 0)::BIGINT AS previous_units,
       coalesce(sum(quantity) FILTER (day BETWEEN 0 AND 27), 0)::BIGINT AS actual_units
FROM (SELECT *, invoice_timestamp::DATE - DATE '2011-02-01' AS day FROM fact_lines WHERE is_valid_sale)
GROUP BY 1
HAVING min(day) < 0
