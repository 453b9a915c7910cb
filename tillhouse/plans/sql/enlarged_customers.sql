-- The customers' keys and countries after merging staging. New ones get keys of their own from far above the real ones.
SELECT customer_key, customer_id, coalesce(fresh.country, stored.country) AS country, stored.is_guest
FROM dim_customer AS stored LEFT JOIN {{built_customers}} AS fresh USING (customer_id)
UNION ALL
SELECT 4e18::BIGINT + row_number() OVER (ORDER BY customer_id), customer_id, country, is_guest
FROM {{merged_customers}}
WHERE merge_action = 'inserted'
