-- Staged sales and cancellations per clock hour and country.
SELECT date_trunc('hour', invoice_date) AS hour_start, country,
       count(*) FILTER (is_valid_sale) AS line_count,
       sum(if(is_valid_sale, quantity, 0))::BIGINT AS units,
       sum(if(is_valid_sale, line_total, 0)) AS revenue,
       sum(if(is_cancellation, line_total, 0)) AS cancelled_revenue
FROM staged_lines
WHERE is_valid_sale OR is_cancellation
GROUP BY 1, 2
