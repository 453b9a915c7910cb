-- Every day of the period that staging covers.
SELECT strftime(day, '%Y%m%d')::INT AS date_key,
       day::DATE AS date_value,
       year(day)::INT AS year,
       quarter(day)::INT AS quarter,
       month(day)::INT AS month,
       monthname(day) AS month_name,
       day(day)::INT AS day,
       dayofweek(day)::INT AS day_of_week,
       dayname(day) AS day_name,
       week(day)::INT AS week_of_year,
       isodow(day) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY)) AS day
      FROM staged_lines)
