-- Each file's columns and its records per class.
SELECT file_name,
       missing_columns,
       len([name FOR name IN header IF NOT list_contains(required, name)])::INT AS extra_columns,
       count(*) FILTER (record_class = 'empty') AS empty_records,
       count(*) FILTER (record_class = 'broken') AS broken_records,
       count(*) FILTER (record_class = 'long') AS long_records,
       count(*) FILTER (record_class = 'short') AS short_records,
       count(*) FILTER (record_class = 'good') AS good_records,
       missing_columns = '' AS accepted
FROM {{parsed_csv_records}}
GROUP BY file_name, missing_columns, header, required
