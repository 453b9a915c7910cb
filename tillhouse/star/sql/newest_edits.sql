-- Each customer's newest account edit.
SELECT *
FROM customer_edits
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY edited_at DESC, edit_id DESC) = 1
