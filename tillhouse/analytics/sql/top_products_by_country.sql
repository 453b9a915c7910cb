-- The ten best-selling products of each country.
WITH sold AS (
    SELECT country, product_key, stock_code, sum(quantity)::BIGINT AS units, sum(line_total) AS revenue
    FROM fact_lines JOIN dim_product USING (product_key) JOIN dim_customer USING (customer_key)
    WHERE is_valid_sale AND country IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, stock_code, product_key))::INT AS product_rank,
       stock_code, units, revenue, revenue / nullif(sum(revenue) OVER (PARTITION BY country), 0) AS revenue_share
FROM sold
QUALIFY product_rank <= 10
