-- The fact built from staging, with business keys standing in for the surrogate ones.
SELECT * EXCLUDE (stock_code, customer_id, code), coalesce(customer_id::VARCHAR, 'guest') AS customer_key
FROM {{fact_build}}
JOIN (SELECT lower(trim(stock_code, ' ')) AS code, min(stock_code) AS product_key FROM {{built_products}} GROUP BY 1)
     ON code = lower(trim(stock_code, ' '))
