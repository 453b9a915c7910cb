-- The usable records of the files that have all required columns.
SELECT file_name,
       field_values[list_position(header, 'InvoiceNo')] AS invoice_no,
       field_values[list_position(header, 'StockCode')] AS stock_code,
       field_values[list_position(header, 'Description')] AS description,
       field_values[list_position(header, 'Quantity')] AS quantity,
       field_values[list_position(header, 'InvoiceDate')] AS invoice_date,
       field_values[list_position(header, 'UnitPrice')] AS unit_price,
       field_values[list_position(header, 'CustomerID')] AS customer_id,
       field_values[list_position(header, 'Country')] AS country
FROM {{parsed_csv_records}}
WHERE missing_columns = '' AND record_class IN ('short', 'good')
