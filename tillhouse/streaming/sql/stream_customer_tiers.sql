-- The live tiers end up equal to those of the customer mart.
SELECT customer_key, total_orders, lifetime_value, last_purchase_date, customer_tier FROM {{mart_customer_segments}}
