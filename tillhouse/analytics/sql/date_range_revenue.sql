-- Rows and revenue in the three reported ranges.
SELECT range_name, count(sales_key) AS transactions, sum(line_total) AS revenue
FROM (
    VALUES ('jan_2011', TIMESTAMP '2011-01-01', TIMESTAMP '2011-01-31 23:59:59.999999'),
           ('q1_2010', TIMESTAMP '2010-01-01', TIMESTAMP '2010-03-31 23:59:59.999999'),
           ('q1_2010_between', TIMESTAMP '2010-01-01', TIMESTAMP '2010-03-31')
) AS ranges(range_name, first_instant, last_instant)
LEFT JOIN fact_lines ON invoice_timestamp BETWEEN first_instant AND last_instant
GROUP BY 1
