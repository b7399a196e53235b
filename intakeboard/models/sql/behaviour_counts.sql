-- uses: counted_applications
WITH counted AS (
    SELECT *,
           (SELECT count(DISTINCT step_id) FROM application_step_submission WHERE application_id = a.application_id)
               AS steps,
           (SELECT count(*) FROM application_form_submission WHERE application_id = a.application_id) AS forms
    FROM counted_applications a
)
SELECT user_id, count(*) AS applications, count(*) FILTER (status = 'submitted') AS submitted,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       sum(steps)::BIGINT AS steps_done, sum(forms)::BIGINT AS forms
FROM counted
GROUP BY user_id
