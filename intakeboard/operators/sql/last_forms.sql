SELECT *, date_diff('day', submitted_at::DATE, $today) AS idle_days
FROM application_form_submission
WHERE application_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY form_id DESC) = 1
