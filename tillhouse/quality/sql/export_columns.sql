-- The names of the export's columns.
SELECT unnest(['invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date', 'unit_price', 'customer_id',
               'country']) AS column_name
