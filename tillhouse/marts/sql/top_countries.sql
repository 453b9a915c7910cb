-- The ten countries with the highest revenue.
SELECT (row_number() OVER (ORDER BY total_revenue DESC, country))::INT AS country_rank,
       country, customer_count, order_count, total_revenue
FROM {{mart_country_performance}}
QUALIFY country_rank <= 10
