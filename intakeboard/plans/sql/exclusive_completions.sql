-- uses: filter_reportable, join_family_plan, user_completions
WITH finished AS (
    SELECT product_id, count(*) OVER (PARTITION BY user_id) AS choices
    FROM user_completions
    JOIN filter_reportable USING (product_id)
    WHERE completed_at < $cutoff
)
SELECT product_id, capacity, count(choices) AS completed, count(*) FILTER (choices = 1) AS exclusive,
       coalesce(sum(1 / choices), 0) AS expected,
       round_even(1000 * exclusive / nullif(capacity, 0), 0) / 10 AS exclusive_fill_pct
FROM filter_reportable
JOIN join_family_plan USING (product_id)
LEFT JOIN finished USING (product_id)
GROUP BY product_id, capacity
