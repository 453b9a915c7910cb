-- Each document's group of texts that are equal but for white space, and the document of it that stays.
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       keep_id = doc_id AS kept,
       sha256(bare) AS text_sha256
FROM compared
