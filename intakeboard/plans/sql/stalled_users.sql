-- uses: stall_threshold, step_rows, last_forms
WITH people AS (
    SELECT product_id, user_id, cohort_name, max(step_order) AS step_reached, max(form_id) AS form_id
    FROM step_rows
    JOIN stall_threshold USING (product_id)
    JOIN last_forms USING (application_id)
    WHERE step_order < threshold AND idle_days > 7
    GROUP BY ALL
)
SELECT product_id, user_id, user_name, cohort_name, step_reached, form_id, title, submitted_at, idle_days
FROM people
JOIN app_user USING (user_id)
JOIN last_forms USING (form_id)
