-- Recency, frequency and value of every registered customer with a valid sale.
SELECT customer_key,
       (DATE '2011-03-01' - max(invoice_timestamp)::DATE)::INT AS recency_days,
       count(DISTINCT invoice_no) AS frequency,
       sum(line_total) AS monetary_value
FROM fact_lines JOIN dim_customer USING (customer_key)
WHERE is_valid_sale AND NOT is_guest
GROUP BY 1
