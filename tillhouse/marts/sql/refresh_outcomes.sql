-- The outcome of refreshing all marts, without the durations.
SELECT table_name AS view_name, 'SUCCESS' AS status, row_count FROM {{mart_totals}}
