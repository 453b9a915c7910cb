-- Each category's monthly revenue against earlier months.
WITH months AS (
    SELECT stock_code[:2] AS category_code, date_trunc('month', invoice_timestamp)::DATE AS sale_month,
           sum(line_total) AS revenue
    FROM fact_lines JOIN dim_product USING (product_key)
    WHERE is_valid_sale
    GROUP BY 1, 2
)
SELECT this.*,
       month_ago.revenue AS previous_month_revenue,
       year_ago.revenue AS previous_year_revenue,
       this.revenue / nullif(month_ago.revenue, 0) AS month_ratio,
       this.revenue / nullif(year_ago.revenue, 0) AS year_ratio,
       sum(this.revenue) OVER (PARTITION BY this.category_code, year(this.sale_month) ORDER BY this.sale_month)
           AS year_to_date_revenue
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.category_code = this.category_code AND month_ago.sale_month = this.sale_month - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.category_code = this.category_code AND year_ago.sale_month = this.sale_month - INTERVAL 1 YEAR
