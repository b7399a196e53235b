-- uses: counted_applications
WITH changes AS (
    SELECT *, lower(applying_status) AS state, lag(state) OVER in_order AS prior,
           bool_or(state IN ('applying', 'submitted'))
               OVER (in_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS revived
    FROM (SELECT DISTINCT * FROM application_status_log)
    WINDOW in_order AS (PARTITION BY application_id ORDER BY log_id)
), points AS (
    SELECT product_id, prior, revived, date_diff('microsecond', a.created_at, changed_at) / 1e6 / 3600 AS hours,
           (SELECT count(DISTINCT step_id) FROM application_step_submission s JOIN application_step USING (step_id)
            WHERE s.application_id = c.application_id AND s.created_at <= c.changed_at) AS steps_done
    FROM changes c
    JOIN counted_applications a USING (application_id)
    WHERE state = 'cancelled' AND prior IS DISTINCT FROM 'cancelled' AND product_id IS NOT NULL
)
SELECT product_id, steps_done, count(*) AS cancellations, count(*) FILTER (prior = 'submitted') AS after_submitting,
       count(*) FILTER (revived) AS undone, median(hours) FILTER (hours >= 0) AS median_hours
FROM points
GROUP BY product_id, steps_done
