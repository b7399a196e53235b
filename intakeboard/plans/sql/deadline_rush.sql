-- uses: user_completions, product_families
WITH days AS (
    SELECT family_code, date_diff('day', completed_at::DATE, apply_end_date::DATE) AS days_before,
           count(*) AS completions
    FROM user_completions
    JOIN product_families USING (product_id)
    WHERE apply_end_date::DATE < $today
    GROUP BY ALL
)
SELECT *, sum(completions) OVER (PARTITION BY family_code ORDER BY days_before DESC)
          / sum(completions) OVER (PARTITION BY family_code) AS cumulative_share
FROM days
