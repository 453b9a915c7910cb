-- Each cohort's buyers and revenue in every later month.
WITH sales AS (
    SELECT customer_key, line_total, date_trunc('month', invoice_timestamp)::DATE AS month,
           min(month) OVER (PARTITION BY customer_key) AS cohort_month
    FROM fact_lines JOIN dim_customer USING (customer_key)
    WHERE is_valid_sale AND NOT is_guest
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM sales GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers, active_customers / cohort_size AS retention,
       sum(line_total) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
