-- The versions of each customer's country and status.
WITH effective AS (
    SELECT * FROM customer_edits
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, edited_at ORDER BY edit_id DESC) = 1
), changes AS (
    SELECT * FROM effective
    WINDOW account AS (PARTITION BY customer_id ORDER BY edited_at)
    QUALIFY row_number() OVER account = 1
         OR country IS DISTINCT FROM lag(country) OVER account
         OR is_active IS DISTINCT FROM lag(is_active) OVER account
)
SELECT customer_id, (row_number() OVER account)::INT AS version_no, country, is_active,
       edited_at AS valid_from, lead(edited_at) OVER account AS valid_to
FROM changes
WINDOW account AS (PARTITION BY customer_id ORDER BY edited_at)
