-- Where each month's sales are after migrating, archiving, erasing closed accounts, updating and archiving again.
WITH closed AS (SELECT customer_key, customer_id FROM dim_customer WHERE NOT is_active AND NOT is_guest),
     remaining AS (FROM dim_customer ANTI JOIN closed USING (customer_key)),
     erased_fact AS (
         FROM fact_lines ANTI JOIN closed USING (customer_key)
         UNION ALL
         SELECT * REPLACE ((SELECT min(customer_key) FROM dim_customer WHERE is_guest) AS customer_key,
                           true AS is_guest_purchase)
         FROM fact_lines SEMI JOIN closed USING (customer_key)
     ),
     erased_lines AS (
         FROM staged_lines ANTI JOIN closed USING (customer_id)
         UNION ALL
         SELECT * REPLACE (NULL AS customer_id, true AS is_guest_purchase)
         FROM staged_lines SEMI JOIN closed USING (customer_id)
     ),
     months AS (
         WITH dim_customer AS (FROM remaining), fact_lines AS (FROM erased_fact), staged_lines AS (FROM erased_lines)
         SELECT date_trunc('month', invoice_timestamp)::DATE AS sale_month,
                count(*) AS row_count,
                count(*) FILTER (is_guest_purchase) AS guest_rows,
                count(DISTINCT customer_key) AS unique_customers,
                sum(line_total) AS revenue
         FROM {{updated_fact}}
         GROUP BY 1
     ),
     declared AS (SELECT sale_month FROM months WHERE sale_month BETWEEN '2009-12-01' AND '2011-12-01')
SELECT sale_month,
       CASE WHEN sale_month NOT IN (FROM declared) THEN 'rejected'
            WHEN date_diff('month', sale_month, (SELECT max(sale_month) FROM declared)) < 12 THEN 'live'
            ELSE 'archive' END AS location,
       * EXCLUDE (sale_month)
FROM months
