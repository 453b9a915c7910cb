-- One row for each cell of the export, raw and trimmed.
SELECT *, regexp_replace(value, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS trimmed
FROM invoice_export UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
