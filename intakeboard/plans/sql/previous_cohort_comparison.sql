-- uses: previous_cohort_link, step_rows, last_steps
WITH figures AS (
    SELECT p.product_id AS prev_product_id,
           (SELECT count(DISTINCT user_id) FROM counted_applications a
            WHERE a.product_id = p.product_id AND status <> 'cancelled') AS prev_started,
           (SELECT count(DISTINCT user_id) FROM step_rows r
            WHERE r.product_id = p.product_id AND status = 'submitted') AS prev_completed,
           (SELECT last_step FROM last_steps l WHERE l.product_id = p.product_id) AS prev_last_step
    FROM product p
)
SELECT product_id, prev_status, prev_product_id, prev_started, prev_completed, prev_last_step,
       round_even(1000 * prev_completed / nullif(prev_started, 0), 0) / 10 AS prev_conversion_pct
FROM previous_cohort_link
LEFT JOIN figures USING (prev_product_id)
