-- The name, type and nulls of each file's columns.
WITH places AS (
    SELECT *, record_class IN ('short', 'good') AS is_used, unnest(generate_series(1, len(header))) AS place
    FROM {{parsed_csv_records}}
), counted AS (
    SELECT file_name, place, translate(lower(header[place]), ' -', '__') AS column_name,
           count(value) AS filled,
           count(*) FILTER (is_used AND value IS NULL) AS null_count,
           count(*) FILTER (regexp_full_match(value, '[+-]?\d{1,18}')) AS integers,
           count(*) FILTER (regexp_full_match(value, '[+-]?\d+(\.\d+)?')) AS numbers,
           count(*) FILTER (lower(value) IN ('true', 'false')) AS booleans
    FROM (
        SELECT *, regexp_replace(if(is_used, field_values[place], NULL), '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '',
                                 'g') AS value
        FROM places
    )
    GROUP BY ALL
)
SELECT file_name, place::INT AS position, column_name,
       CASE WHEN column_name LIKE '%date%' AND column_name NOT LIKE '%id%' THEN 'timestamp'
            WHEN filled = 0 THEN 'text'
            WHEN null_count = 0 AND integers = filled THEN 'bigint'
            WHEN numbers = filled THEN 'numeric'
            WHEN null_count = 0 AND booleans = filled THEN 'boolean'
            ELSE 'text' END AS inferred_type,
       null_count
FROM counted
