-- Where each month's staged rows go when a fact is built from them.
WITH lines AS (SELECT *, lower(trim(stock_code, ' ')) AS code FROM staged_lines),
marked AS (
    SELECT *, code IN (SELECT code FROM lines WHERE is_valid_sale) AS is_sold,
           EXISTS(FROM lines AS sale WHERE sale.is_valid_sale AND sale.customer_id = lines.customer_id) AS is_buyer
    FROM lines
)
SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
       count(*) AS staged_rows,
       count(*) FILTER (NOT is_sold) AS unsold_product_rows,
       count(*) FILTER (is_sold)
           - count(DISTINCT (lower(trim(invoice_no, ' ')), code, date_trunc('second', invoice_date), quantity,
                             unit_price))
             FILTER (is_sold) AS repeated_rows,
       staged_rows - unsold_product_rows - repeated_rows AS fact_rows,
       count(customer_id) FILTER (is_sold AND NOT is_buyer) AS guest_fallback_rows
FROM marked
GROUP BY 1
