-- The mean customer of each tier.
SELECT customer_tier, count(*) AS customer_count,
       avg(recency_days) AS avg_recency, avg(frequency) AS avg_frequency, avg(monetary_value) AS avg_monetary
FROM {{mart_customer_segments}}
GROUP BY 1
