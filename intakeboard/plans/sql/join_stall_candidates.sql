-- uses: step_rows, last_forms
SELECT application_id, user_id, product_id, form_id AS last_form_id, submitted_at AS last_form_at,
       min(step_order) AS min_step, max(step_order) AS max_step
FROM step_rows
JOIN last_forms USING (application_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
