-- uses: stall_threshold, step_rows, last_forms
WITH idle AS (
    SELECT application_id, product_id, user_id, max(step_order) AS furthest
    FROM step_rows
    JOIN last_forms USING (application_id)
    WHERE status <> 'cancelled' AND idle_days >= 7
    GROUP BY ALL
)
SELECT product_id, cohort_name, threshold, count(DISTINCT user_id) FILTER (furthest < threshold) AS stalled_documented
FROM stall_threshold
LEFT JOIN idle USING (product_id)
GROUP BY product_id, cohort_name, threshold
