-- The rows and revenue of each table after an incremental load and an update.
WITH all_staged AS (FROM staged_lines UNION ALL BY NAME SELECT *, '9999' AS batch_id FROM {{staging_incremental_load}})
FROM (
    WITH staged_lines AS (FROM all_staged),
         final_products AS {{enlarged_products}},
         final_customers AS {{enlarged_customers}},
         final_fact AS {{updated_fact}}
    FROM (
        WITH dim_product AS (FROM final_products), dim_customer AS (FROM final_customers),
             fact_lines AS (FROM final_fact)
        FROM {{mart_totals}}
    )
    UNION ALL SELECT 'staged_lines', count(*), sum(line_total) FROM staged_lines
    UNION ALL SELECT 'dim_product', count(*), NULL FROM final_products
    UNION ALL SELECT 'dim_customer', count(*), sum(total_revenue) FROM {{merged_customers}}
    UNION ALL SELECT 'fact_lines', count(*), sum(line_total) FROM final_fact
)
