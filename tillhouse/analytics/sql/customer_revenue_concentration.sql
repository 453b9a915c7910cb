-- The registered customers ranked by revenue, with their class.
WITH ranked AS (
    SELECT customer_key, lifetime_value AS revenue, row_number() OVER best_first AS revenue_rank,
           sum(lifetime_value) OVER best_first AS cumulative_revenue, sum(lifetime_value) OVER () AS whole
    FROM {{mart_customer_segments}}
    WINDOW best_first AS (ORDER BY lifetime_value DESC, customer_key)
)
SELECT * EXCLUDE (whole), cumulative_revenue / nullif(whole, 0) AS cumulative_share,
       CASE WHEN (cumulative_revenue - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
