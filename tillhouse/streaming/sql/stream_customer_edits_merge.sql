-- Every customer's state after all edits.
SELECT customer_id, edited.country, edited.is_active, edit_id AS last_edit_id
FROM {{edited_customers}} AS edited LEFT JOIN {{newest_edits}} AS newest USING (customer_id)
WHERE customer_id IS NOT NULL
