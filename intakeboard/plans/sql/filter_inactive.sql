-- uses: last_forms
SELECT application_id, form_id AS last_form_id, submitted_at AS last_form_at, idle_days
FROM last_forms
WHERE idle_days > 7
