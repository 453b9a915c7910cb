-- The products' keys after merging staging. New ones get keys of their own from far above the real ones.
SELECT product_key, stock_code, description FROM dim_product
UNION ALL
SELECT 4e18::BIGINT + row_number() OVER (ORDER BY stock_code), stock_code, description
FROM {{built_products}} ANTI JOIN dim_product USING (stock_code)
