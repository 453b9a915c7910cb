-- Each day's revenue against the last eight of the same weekday.
WITH days AS (SELECT invoice_timestamp::DATE AS date_value, sum(line_total) AS revenue
              FROM fact_lines WHERE is_valid_sale GROUP BY 1),
histories AS (
    SELECT *, list(revenue) OVER (PARTITION BY dayofweek(date_value) ORDER BY date_value
                                  ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS history
    FROM days
)
SELECT date_value, revenue,
       if(len(history) >= 4, list_avg(history), NULL) AS expected_revenue,
       if(list_unique(history) > 1, (revenue - expected_revenue) / list_stddev_samp(history), NULL) AS z_score,
       coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM histories
