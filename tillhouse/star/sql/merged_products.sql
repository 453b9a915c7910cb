-- The product dimension after merging staging, without its surrogate key.
WITH fresh AS (SELECT * EXCLUDE (product_pk_id) FROM {{built_products}})
SELECT fresh.* REPLACE (stored.first_seen_date AS first_seen_date, stored.is_active AS is_active),
       'updated' AS merge_action
FROM fresh JOIN dim_product AS stored ON fresh.stock_code = stored.stock_code
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN dim_product USING (stock_code)
UNION ALL
SELECT * EXCLUDE (product_key), 'kept' FROM dim_product ANTI JOIN fresh USING (stock_code)
