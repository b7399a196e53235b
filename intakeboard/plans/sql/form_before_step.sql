SELECT s.application_id, s.step_id, s.created_at, f.form_id, f.title,
       date_diff('microsecond', f.submitted_at, s.created_at) / 60e6 AS minutes_since_form
FROM application_step_submission s
LEFT JOIN application_form_submission f ON f.application_id = s.application_id AND f.submitted_at <= s.created_at
WHERE s.application_id IS NOT NULL AND s.step_id IS NOT NULL AND s.created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.application_id, s.step_id, s.created_at
                           ORDER BY f.submitted_at DESC, f.form_id DESC) = 1
