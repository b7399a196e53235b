SELECT application_id, day AS last_active_date,
       lead(day) OVER (PARTITION BY application_id ORDER BY day) AS resumed_date
FROM (SELECT DISTINCT application_id, submitted_at::DATE AS day FROM application_form_submission)
WHERE day <= $today
