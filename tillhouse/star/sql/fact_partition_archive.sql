-- Where each month of the fact is once all but the latest twelve are archived.
SELECT date_trunc('month', invoice_timestamp)::DATE AS sale_month,
       if(date_diff('month', invoice_timestamp, (SELECT max(invoice_timestamp) FROM fact_lines)) < 12, 'live',
          'archive') AS location,
       count(*) AS row_count,
       sum(line_total) AS revenue
FROM fact_lines
GROUP BY 1, 2
