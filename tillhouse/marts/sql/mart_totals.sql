-- The rows and revenue of each mart.
SELECT 'mart_monthly_summary' AS table_name, count(*) AS row_count, sum(total_revenue) AS revenue
FROM {{mart_monthly_summary}}
UNION ALL SELECT 'mart_top_products', count(*), sum(total_revenue) FROM {{mart_top_products}}
UNION ALL SELECT 'mart_customer_segments', count(*), sum(lifetime_value) FROM {{mart_customer_segments}}
UNION ALL SELECT 'mart_daily_trend', count(*), sum(revenue) FROM {{mart_daily_trend}}
UNION ALL SELECT 'mart_country_performance', count(*), sum(total_revenue) FROM {{mart_country_performance}}
UNION ALL SELECT 'mart_category_analysis', count(*), sum(total_revenue) FROM {{mart_category_analysis}}
