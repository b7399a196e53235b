WITH statuses_then AS (
    FROM application_status_log
    WHERE changed_at < '2024-01-17 01:00'
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY log_id DESC) = 1
), applications_then AS (
    SELECT a.* REPLACE (if(s.log_id IS NULL, 'applying', s.applying_status) AS applying_status)
    FROM application a
    LEFT JOIN statuses_then s USING (application_id)
    WHERE created_at < '2024-01-17 01:00'
), submissions_then AS (
    FROM application_step_submission WHERE created_at < '2024-01-17 01:00'
), forms_then AS (
    FROM application_form_submission WHERE submitted_at < '2024-01-17 01:00'
)
SELECT DATE '2024-01-17' AS report_date, *
FROM (
    WITH application AS (FROM applications_then),
         application_step_submission AS (FROM submissions_then),
         application_form_submission AS (FROM forms_then)
    FROM {cohort_scorecard at 2024-01-17 06:00}
)
