-- The landed rows of each file.
SELECT file_name, count(*) AS rows_landed, count(*) - count(customer_id) AS guest_rows,
       count(DISTINCT invoice_no) AS invoice_count
FROM {{csv_file_read}}
GROUP BY 1
