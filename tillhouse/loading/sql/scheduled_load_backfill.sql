-- The log of the daily 08:00 runs that would have loaded the export.
WITH dated AS (
    SELECT *, sold_at::DATE + if(hour(sold_at) < 8, 0, 1) AS run_day FROM {{parsed_export}} WHERE sold_at IS NOT NULL
), runs AS (
    SELECT unnest(generate_series(min(run_day), max(run_day), INTERVAL 1 DAY))::DATE AS run_day FROM dated
)
SELECT strftime(run_day, '%Y%m%d_080000') AS batch_id,
       if(count(sold_at) > 0, 'SUCCESS', 'SUCCESS_NO_DATA') AS status,
       count(sold_at) AS rows_extracted,
       count(*) FILTER (is_quarantined) AS rows_quarantined,
       count(DISTINCT (invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country))
           FILTER (verdict = 'passed') AS rows_loaded_staging
FROM runs LEFT JOIN dated USING (run_day)
GROUP BY run_day
