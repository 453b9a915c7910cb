-- The one staged line that stands for each sale.
SELECT md5(concat_ws('|', lower(trim(invoice_no, ' ')), lower(trim(stock_code, ' ')),
                     strftime(invoice_date, '%Y-%m-%d %H:%M:%S'), quantity, unit_price)) AS sales_pk_id,
       stock_code, customer_id,
       strftime(invoice_date, '%Y%m%d')::INT AS date_key,
       invoice_no,
       invoice_date AS invoice_timestamp,
       quantity, unit_price, line_total, is_cancellation, is_valid_sale, is_return, is_guest_purchase, batch_id
FROM staged_lines
QUALIFY row_number() OVER (
    PARTITION BY sales_pk_id
    ORDER BY customer_id NULLS LAST, line_total DESC, is_valid_sale DESC, batch_id,
             invoice_date, invoice_no, stock_code, is_cancellation, is_return, is_guest_purchase
) = 1
