-- The customer dimension after merging staging, without its surrogate key.
WITH fresh AS (SELECT * EXCLUDE (customer_pk_id) FROM {{built_customers}})
SELECT stored.customer_id, if(fresh.is_guest, stored.country, fresh.country) AS country, stored.is_guest,
       stored.first_purchase_date, fresh.last_purchase_date, fresh.total_orders, fresh.total_revenue, stored.is_active,
       'updated' AS merge_action
FROM fresh JOIN dim_customer AS stored
     ON fresh.customer_id IS NOT DISTINCT FROM stored.customer_id AND (stored.is_guest OR NOT fresh.is_guest)
UNION ALL
SELECT *, 'inserted'
FROM fresh ANTI JOIN dim_customer AS stored
     ON fresh.customer_id IS NOT DISTINCT FROM stored.customer_id AND (stored.is_guest OR NOT fresh.is_guest)
UNION ALL
SELECT * EXCLUDE (customer_key), 'kept'
FROM dim_customer AS stored ANTI JOIN fresh
     ON fresh.customer_id IS NOT DISTINCT FROM stored.customer_id AND (stored.is_guest OR NOT fresh.is_guest)
