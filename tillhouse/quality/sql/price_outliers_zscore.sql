-- The valid sales more than three deviations from their product's mean price, decided in whole numbers.
WITH moments AS (
    SELECT sales_key, product_key, unit_price, (unit_price * 100)::HUGEINT AS cents,
           count(*) OVER product AS n, sum(cents) OVER product AS total, sum(cents * cents) OVER product AS squares
    FROM fact_lines
    WHERE is_valid_sale
    WINDOW product AS (PARTITION BY product_key)
)
SELECT sales_key, product_key, unit_price, total / n / 100 AS mean_price,
       (cents - total / n) / sqrt((n * squares - total * total) / n / (n - 1)) AS z_score
FROM moments
WHERE (n * cents - total) * (n * cents - total) * (n - 1) > 9 * n * (n * squares - total * total)
