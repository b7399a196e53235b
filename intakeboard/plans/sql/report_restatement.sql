-- uses: application_change_merge, last_steps
WITH sides AS (
    SELECT 'before' AS side, * FROM application
    UNION ALL
    SELECT 'after', * EXCLUDE (last_change_id) FROM application_change_merge
), judged AS (
    SELECT a.*, lower(applying_status) AS status,
           EXISTS (FROM application_step_submission h
                   JOIN application_step s USING (step_id)
                   WHERE h.application_id = a.application_id AND s.step_order = l.last_step AND h.created_at < $cutoff)
               AS finished
    FROM sides a
    JOIN app_user USING (user_id)
    LEFT JOIN last_steps l USING (product_id)
    WHERE lower(user_role) <> 'admin' AND lower(email) NOT LIKE '%@staff.example' AND product_id IS NOT NULL
), counts AS (
    SELECT side, product_id, count(*) FILTER (created_at < $cutoff) AS started,
           count(DISTINCT user_id) FILTER (status = 'submitted' AND finished) AS completed,
           count(DISTINCT user_id) FILTER (status = 'cancelled') AS cancelled
    FROM judged
    GROUP BY side, product_id
    HAVING count(product_name) FILTER (created_at < $cutoff) > 0
)
SELECT product_id,
       coalesce(b.started, 0) AS started_before, coalesce(a.started, 0) AS started_after,
       coalesce(b.completed, 0) AS completed_before, coalesce(a.completed, 0) AS completed_after,
       coalesce(b.cancelled, 0) AS cancelled_before, coalesce(a.cancelled, 0) AS cancelled_after
FROM (FROM counts WHERE side = 'before') b
FULL JOIN (FROM counts WHERE side = 'after') a USING (product_id)
WHERE started_before <> started_after OR completed_before <> completed_after OR cancelled_before <> cancelled_after
