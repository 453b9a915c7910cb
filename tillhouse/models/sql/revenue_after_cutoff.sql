-- The actual revenue on each of the 30 days that are forecast.
SELECT DATE '2011-01-30' + step::INT AS date_value, coalesce(sum(line_total), 0) AS actual_revenue
FROM range(30) AS days(step)
LEFT JOIN fact_lines ON is_valid_sale AND invoice_timestamp::DATE = DATE '2011-01-30' + step::INT
GROUP BY 1
