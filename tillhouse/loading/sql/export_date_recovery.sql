-- The clean lines of the rows dated in ISO form or by day only. They pass the load rules under a stand-in date.
WITH written AS (
    SELECT *, regexp_replace(invoice_date, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS bare,
           CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?') THEN 'iso'
                WHEN regexp_full_match(bare, '\d{1,2}/\d{1,2}/\d{4}') THEN 'day_only' END AS form,
           try_strptime(replace(bare, 'T', ' '), ['%m/%d/%Y', '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
               AS moment
    FROM invoice_export
), cleaned AS (
    WITH invoice_export AS (
        SELECT * REPLACE ('1/1/2000 0:00' AS invoice_date, moment::VARCHAR AS moment), invoice_date AS original
        FROM written
        WHERE form IS NOT NULL AND year(moment) > 0
    )
    FROM {{clean_lines}}
)
SELECT * EXCLUDE (raw) REPLACE (raw.moment::TIMESTAMP AS invoice_date), raw.form AS date_form FROM cleaned
