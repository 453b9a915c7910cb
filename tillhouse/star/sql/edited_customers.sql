-- The customer dimension after merging the account edits, without its surrogate key.
SELECT customer_id,
       if(edit_id IS NULL, stored.country, edit.country) AS country,
       coalesce(is_guest, false) AS is_guest,
       first_purchase_date, last_purchase_date, total_orders,
       total_revenue::DECIMAL(38, 2) AS total_revenue,
       if(edit_id IS NULL, stored.is_active, edit.is_active) AS is_active,
       CASE WHEN edit_id IS NULL THEN 'kept' WHEN customer_key IS NULL THEN 'inserted' ELSE 'updated' END
           AS merge_action
FROM dim_customer AS stored FULL JOIN {{newest_edits}} AS edit USING (customer_id)
