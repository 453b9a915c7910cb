-- The clean lines of the whole export.
SELECT * EXCLUDE (raw) FROM {{clean_lines}}
