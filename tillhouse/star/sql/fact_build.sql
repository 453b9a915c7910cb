-- The sales of products that were validly sold; customers without a valid sale become the guest.
SELECT * REPLACE (if(customer_id IN (SELECT customer_id FROM staged_lines WHERE is_valid_sale), customer_id, NULL)
                      AS customer_id)
FROM {{staged_sales}}
WHERE lower(trim(stock_code, ' ')) IN (SELECT lower(trim(stock_code, ' ')) FROM staged_lines WHERE is_valid_sale)
