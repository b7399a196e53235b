-- uses: cohort_scorecard, stalled_documented, previous_cohort_stride, step_rows
WITH compared AS (
    SELECT product_id, prev_status, prev_product_id, prev_started,
           CASE WHEN prev_product_id IS NOT NULL THEN (
               SELECT count(DISTINCT user_id) FROM step_rows r
               WHERE r.product_id = prev_product_id AND status = 'submitted'
           ) END AS prev_completed
    FROM previous_cohort_stride
)
SELECT s.* EXCLUDE (prev_status, prev_product_id, prev_started, prev_completed, prev_conversion_pct)
           REPLACE (d.stalled_documented AS stalled),
       c.* EXCLUDE (product_id),
       round_even(1000 * c.prev_completed / nullif(c.prev_started, 0), 0) / 10 AS prev_conversion_pct
FROM cohort_scorecard s
JOIN stalled_documented d USING (product_id)
JOIN compared c USING (product_id)
