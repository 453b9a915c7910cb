-- The fact's rows per declared month, and those outside them.
WITH partitions AS (
    SELECT strftime(month, '%Y_%m') AS partition_name
    FROM generate_series(DATE '2009-12-01', DATE '2011-12-01', INTERVAL 1 MONTH) AS months(month)
    UNION ALL SELECT 'out_of_range'
), placed AS (
    SELECT *, if(invoice_timestamp >= '2009-12-01' AND invoice_timestamp < '2012-01-01',
                 strftime(invoice_timestamp, '%Y_%m'), 'out_of_range') AS partition_name
    FROM fact_lines
)
SELECT partition_name, count(sales_key) AS row_count, count(DISTINCT sales_pk_id) AS distinct_sales_ids,
       coalesce(sum(line_total), 0) AS revenue
FROM partitions LEFT JOIN placed USING (partition_name)
GROUP BY 1
