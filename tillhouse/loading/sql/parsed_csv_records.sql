-- Every delivered record with its file's header, its class, and its values with missing ones as null.
WITH decoded AS (
    SELECT file_name, record_no,
           coalesce(array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], ''),
                    '') AS text
    FROM csv_records
), split AS (
    SELECT *,
           CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                      FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM decoded
), headed AS (
    SELECT *, coalesce(first_value(fields) OVER file, []) AS header, row_number() OVER file = 1 AS is_header
    FROM split
    WINDOW file AS (PARTITION BY file_name ORDER BY record_no)
)
SELECT file_name, record_no, text, header,
       ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country']
           AS required,
       coalesce(array_to_string([name FOR name IN required IF NOT list_contains(header, name)], ','), '')
           AS missing_columns,
       [if(field IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field)
        FOR field IN fields] AS field_values,
       CASE WHEN is_header THEN 'header'
            WHEN text = '' THEN 'empty'
            WHEN fields IS NULL THEN 'broken'
            WHEN len(fields) > len(header) THEN 'long'
            WHEN len(fields) < len(header) THEN 'short'
            ELSE 'good' END AS record_class
FROM headed
