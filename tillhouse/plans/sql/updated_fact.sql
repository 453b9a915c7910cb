-- The fact after merging staging. Added rows have no sales_key.
WITH products AS {{enlarged_products}}, customers AS {{enlarged_customers}}
FROM fact_lines
UNION ALL BY NAME
FROM (WITH dim_product AS (FROM products), dim_customer AS (FROM customers) FROM {{appended_sales}})
