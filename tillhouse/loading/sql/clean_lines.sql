-- Each distinct export row that passes the load rules as a clean line, with the raw row beside it.
SELECT upper(t_invoice_no) AS invoice_no,
       upper(t_stock_code) AS stock_code,
       coalesce(t_description, 'UNKNOWN PRODUCT') AS description,
       units AS quantity,
       sold_at AS invoice_date,
       round(price, 2)::DECIMAL(10, 2) AS unit_price,
       customer AS customer_id,
       coalesce(array_to_string(
           [upper(part[1]) || lower(part[2:])
            FOR part IN regexp_extract_all(coalesce(t_country, 'Unknown'), '\pL+|\PL+')],
           ''), '') AS country,
       round(units * price, 2)::DECIMAL(18, 2) AS line_total,
       upper(t_invoice_no) LIKE 'C%' AS is_cancellation,
       units < 0 AND price = 0 AND customer IS NULL AND NOT is_cancellation AS is_adjustment,
       customer IS NULL AS is_guest_purchase,
       units > 0 AND price > 0 AND NOT is_cancellation AS is_valid_sale,
       units < 0 AND NOT is_adjustment AS is_return,
       raw
FROM (SELECT DISTINCT * FROM {{parsed_export}} WHERE verdict = 'passed') AS raw
