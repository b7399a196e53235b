-- uses: open_cohorts, filter_reportable, stall_threshold, join_stall_candidates, mailboxes
WITH satisfied AS (
    SELECT mailbox
    FROM counted_applications
    JOIN filter_reportable USING (product_id)
    JOIN mailboxes USING (user_id)
    WHERE status = 'submitted'
)
SELECT mailbox, -remaining_days AS days_left, application_id, user_id, product_id, cohort_name,
       max_step AS step_reached, date_diff('day', last_form_at::DATE, $today) AS idle_days
FROM join_stall_candidates
JOIN counted_applications USING (application_id, user_id, product_id)
JOIN open_cohorts USING (product_id)
JOIN stall_threshold USING (product_id)
JOIN mailboxes USING (user_id)
WHERE status = 'applying' AND max_step < threshold AND idle_days >= 7 AND mailbox NOT IN (FROM satisfied)
QUALIFY row_number() OVER (PARTITION BY mailbox ORDER BY days_left, application_id) = 1
