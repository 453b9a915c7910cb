-- The records that a load refuses.
SELECT file_name, record_no,
       CASE WHEN missing_columns <> '' THEN 'file lacks ' || missing_columns
            WHEN record_class = 'broken' THEN 'broken quoting'
            ELSE 'more fields than the header' END AS reason,
       text AS content
FROM {{parsed_csv_records}}
WHERE missing_columns <> '' OR record_class IN ('broken', 'long')
