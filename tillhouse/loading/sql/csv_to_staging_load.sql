-- The clean lines of all delivered files, each with the first file that held it.
WITH invoice_export AS (SELECT * EXCLUDE (file_name), min(file_name) AS source_file FROM {{csv_file_read}} GROUP BY ALL)
SELECT * EXCLUDE (raw), raw.source_file FROM {{clean_lines}}
