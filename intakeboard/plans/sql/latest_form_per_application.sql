-- uses: last_forms
SELECT application_id, form_id, title, submitted_at, forms, idle_days, newest_at,
       newest_at IS NOT NULL AND (submitted_at IS NULL OR submitted_at < newest_at) AS hides_newer
FROM last_forms
JOIN (SELECT application_id, count(*) AS forms, max(submitted_at) AS newest_at
      FROM application_form_submission GROUP BY application_id) USING (application_id)
