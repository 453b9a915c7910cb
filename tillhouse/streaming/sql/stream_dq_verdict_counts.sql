-- The export's rows per invoice day and verdict.
SELECT sold_at::DATE AS invoice_day, verdict, count(*) AS row_count FROM {{parsed_export}} GROUP BY 1, 2
