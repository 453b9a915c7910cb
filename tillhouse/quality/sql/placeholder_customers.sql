-- The customer rows with id 0 or null, and their part of the fact.
SELECT customer_key, customer_id, country, is_guest, first_purchase_date,
       count(sales_key) AS fact_rows,
       count(*) FILTER (NOT is_guest_purchase) AS non_guest_rows,
       coalesce(sum(line_total), 0) AS revenue
FROM dim_customer LEFT JOIN fact_lines USING (customer_key)
WHERE coalesce(customer_id, 0) = 0
GROUP BY ALL
