-- The monthly mart of a warehouse built from the export.
WITH staged_lines AS (SELECT *, 'only' AS batch_id FROM {{staging_full_load}}),
     fact_lines AS {{built_fact}}
SELECT * FROM {{mart_monthly_summary}}
