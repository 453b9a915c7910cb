-- Valid sales per day, with moving averages over selling days.
WITH days AS (
    SELECT invoice_timestamp::DATE AS date_value,
           year(date_value)::INT AS year,
           month(date_value)::INT AS month,
           dayofweek(date_value)::INT AS day_of_week,
           isodow(date_value) >= 6 AS is_weekend,
           count(DISTINCT invoice_no) AS order_count,
           sum(quantity)::BIGINT AS units_sold,
           sum(line_total) AS revenue,
           count(DISTINCT customer_key) AS unique_customers,
           count(DISTINCT product_key) AS unique_products
    FROM fact_lines
    WHERE is_valid_sale
    GROUP BY 1
)
SELECT *,
       (round(sum(revenue * 100) OVER short / count(*) OVER short)::BIGINT * 0.01)::DECIMAL(38, 2) AS revenue_7day_ma,
       (round(sum(revenue * 100) OVER long / count(*) OVER long)::BIGINT * 0.01)::DECIMAL(38, 2) AS revenue_30day_ma
FROM days
WINDOW short AS (ORDER BY date_value ROWS 6 PRECEDING), long AS (ORDER BY date_value ROWS 29 PRECEDING)
