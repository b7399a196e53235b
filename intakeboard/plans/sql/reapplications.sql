-- uses: counted_applications
SELECT application_id, user_id, product_id, row_number() OVER attempts AS attempt_number,
       lag(application_id) OVER attempts AS prior_application_id,
       coalesce(lag(status) OVER attempts = 'cancelled', false) AS prior_cancelled,
       coalesce(status = 'submitted', false) AS submitted,
       date_diff('microsecond', lag(created_at) OVER attempts, created_at) / 3600e6 AS hours_between
FROM counted_applications
WHERE product_id IS NOT NULL AND created_at IS NOT NULL
WINDOW attempts AS (PARTITION BY user_id, product_id ORDER BY created_at, application_id)
QUALIFY attempt_number > 1
