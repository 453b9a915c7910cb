-- Valid sales per category in the seven days from each day.
SELECT invoice_timestamp::DATE - days_back::INT AS window_start, stock_code[:2] AS category_code,
       count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(line_total) AS revenue
FROM (SELECT *, unnest(range(7)) AS days_back FROM fact_lines JOIN dim_product USING (product_key) WHERE is_valid_sale)
GROUP BY 1, 2
