-- The staged sales that the fact lacks, with their dimension keys but without a surrogate key of their own.
SELECT sales_pk_id,
       product_key,
       coalesce(customer_key, (SELECT min(customer_key) FROM dim_customer WHERE is_guest)) AS customer_key,
       sale.* EXCLUDE (sales_pk_id, stock_code, customer_id)
FROM {{staged_sales}} AS sale
JOIN (SELECT lower(trim(stock_code, ' ')) AS code, min(product_key) AS product_key FROM dim_product GROUP BY 1)
     ON code = lower(trim(sale.stock_code, ' '))
LEFT JOIN (SELECT customer_id, min(customer_key) AS customer_key FROM dim_customer GROUP BY 1) USING (customer_id)
WHERE sales_pk_id NOT IN (SELECT sales_pk_id FROM fact_lines)
