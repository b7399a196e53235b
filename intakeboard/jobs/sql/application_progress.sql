-- uses: completing_rows, last_forms
WITH steps AS (
    SELECT application_id, count(DISTINCT step_id) AS steps_done,
           min(step_order) AS min_step, max(step_order) AS max_step
    FROM step_rows
    GROUP BY application_id
), finished AS (
    SELECT application_id, min(handed_in_at) AS completed_at FROM completing_rows GROUP BY application_id
)
SELECT application_id, user_id, product_id, status, created_at, coalesce(steps_done, 0) AS steps_done,
       min_step, max_step, completed_at, form_id AS last_form_id, idle_days
FROM counted_applications
LEFT JOIN steps USING (application_id)
LEFT JOIN finished USING (application_id)
LEFT JOIN last_forms USING (application_id)
