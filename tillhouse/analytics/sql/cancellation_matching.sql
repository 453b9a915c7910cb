-- Each cancellation with the customer's latest earlier sale of the product.
SELECT undo.sales_key AS cancellation_key,
       sale.sales_key AS sale_key,
       sale.invoice_no AS sale_invoice_no,
       (undo.invoice_timestamp::DATE - sale.invoice_timestamp::DATE)::INT AS days_between,
       undo.unit_price = sale.unit_price AS same_price,
       abs(undo.quantity::BIGINT) > sale.quantity AS exceeds_sale
FROM (FROM fact_lines WHERE is_cancellation) AS undo
LEFT JOIN (FROM fact_lines JOIN dim_customer USING (customer_key) WHERE is_valid_sale AND NOT is_guest) AS sale
     ON sale.customer_key = undo.customer_key AND sale.product_key = undo.product_key
    AND sale.invoice_timestamp <= undo.invoice_timestamp AND sale.sales_key <> undo.sales_key
QUALIFY row_number() OVER (PARTITION BY undo.sales_key ORDER BY sale.invoice_timestamp DESC, sale.sales_key DESC) = 1
