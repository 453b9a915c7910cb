-- The repeats in each dimension, and how a calendar made from staging covers the fact.
WITH dim_date AS {{dim_date_build}},
     counted AS (
         SELECT 'dim_date' AS table_name, count(*) AS row_count,
                count(*) - count(DISTINCT date_key) AS repeated_keys,
                count(*) - count(DISTINCT date_value) AS repeated_ids,
                min(date_value) AS min_date, max(date_value) AS max_date,
                coalesce(max_date - min_date + 1 - count(DISTINCT date_value), 0) AS missing_days,
                (SELECT count(*) FROM fact_lines ANTI JOIN dim_date USING (date_key)) AS orphan_fact_rows
         FROM dim_date
         UNION ALL
         SELECT 'dim_product', count(*), count(*) - count(DISTINCT product_key),
                count(*) - count(DISTINCT lower(trim(stock_code, ' '))), NULL, NULL, NULL, NULL
         FROM dim_product
         UNION ALL
         SELECT 'dim_customer', count(*), count(*) - count(DISTINCT customer_key),
                count(*) - count(DISTINCT coalesce(customer_id::VARCHAR, if(is_guest, 'GUEST', 'NULL'))),
                NULL, NULL, NULL, NULL
         FROM dim_customer
     )
SELECT *, row_count > 0 AND greatest(repeated_keys, repeated_ids, missing_days, orphan_fact_rows) = 0 AS passed
FROM counted
