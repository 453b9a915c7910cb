-- The violations of each declared not-null and unique constraint.
WITH nulls AS (
    SELECT 'staged_lines' AS table_name, * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (customer_id, loaded_at, batch_id, source_file)))
                 FROM staged_lines)
        ON COLUMNS(*))
    UNION ALL SELECT 'fact_lines', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM fact_lines) ON COLUMNS(*))
    UNION ALL SELECT 'dim_product', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['product_key', 'stock_code', 'description'])) FROM dim_product)
            ON COLUMNS(*))
    UNION ALL SELECT 'dim_customer', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['customer_key', 'is_guest'])) FROM dim_customer) ON COLUMNS(*))
    UNION ALL SELECT 'batch_log', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(['batch_id', 'batch_start', 'status'])) FROM batch_log) ON COLUMNS(*))
)
SELECT table_name, 'not_null' AS constraint_kind, name AS column_name, value AS violations FROM nulls
UNION ALL SELECT 'fact_lines', 'unique', 'sales_key', count(sales_key) - count(DISTINCT sales_key) FROM fact_lines
UNION ALL SELECT 'fact_lines', 'unique', 'sales_pk_id', count(sales_pk_id) - count(DISTINCT sales_pk_id) FROM fact_lines
UNION ALL SELECT 'dim_product', 'unique', 'product_key', count(product_key) - count(DISTINCT product_key)
FROM dim_product
UNION ALL SELECT 'dim_product', 'unique', 'stock_code', count(stock_code) - count(DISTINCT stock_code) FROM dim_product
UNION ALL SELECT 'dim_customer', 'unique', 'customer_key', count(customer_key) - count(DISTINCT customer_key)
FROM dim_customer
UNION ALL SELECT 'dim_customer', 'unique', 'customer_id', count(customer_id) - count(DISTINCT customer_id)
FROM dim_customer
UNION ALL SELECT 'batch_log', 'unique', 'batch_id', count(batch_id) - count(DISTINCT batch_id) FROM batch_log
UNION ALL SELECT table_name, 'unique', replace(table_name, 'dim_', '') || '_pk_id', repeated_ids
FROM {{dimension_audit}} WHERE table_name <> 'dim_date'
