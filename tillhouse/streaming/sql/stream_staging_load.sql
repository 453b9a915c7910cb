-- Streaming stages the same lines as a full load.
SELECT * FROM {{staging_full_load}}
