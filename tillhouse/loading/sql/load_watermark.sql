-- How an incremental load would divide the export.
SELECT {{staging_watermark}} AS watermark,
       count(*) FILTER (is_new) AS rows_to_extract,
       count(*) - rows_to_extract AS rows_skipped
FROM (SELECT {{staging_watermark}} IS NULL OR sold_at > {{staging_watermark}} AS is_new FROM {{parsed_export}})
