SELECT application_id, created_at AS active_at FROM application_step_submission WHERE created_at IS NOT NULL
UNION ALL
SELECT application_id, submitted_at FROM application_form_submission WHERE submitted_at IS NOT NULL
