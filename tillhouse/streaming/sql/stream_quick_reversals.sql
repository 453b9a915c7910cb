-- Each cancellation that undoes a sale in full within 72 hours, with the latest such sale.
WITH lines AS (FROM fact_lines WHERE NOT is_guest_purchase)
SELECT undo.sales_key AS cancellation_key, sale.sales_key AS sale_key, customer_key, product_key,
       (epoch_us(undo.invoice_timestamp) - epoch_us(sale.invoice_timestamp)) // 60000000 AS minutes_between
FROM lines AS undo JOIN lines AS sale USING (customer_key, product_key, unit_price)
WHERE undo.is_cancellation AND sale.is_valid_sale AND sale.sales_key <> undo.sales_key
  AND undo.quantity::BIGINT + sale.quantity = 0
  AND sale.invoice_timestamp BETWEEN undo.invoice_timestamp - INTERVAL 72 HOUR AND undo.invoice_timestamp
QUALIFY row_number() OVER (PARTITION BY undo.sales_key ORDER BY sale.invoice_timestamp DESC, sale.sales_key DESC) = 1
