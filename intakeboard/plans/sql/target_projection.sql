-- uses: cohort_scorecard, user_completions
WITH recent AS (
    SELECT product_id, family_code, target_count, completed,
           completed - (SELECT count(*) FROM user_completions u
                        WHERE u.product_id = s.product_id AND completed_at < $cutoff - INTERVAL 7 DAY)
               AS completed_last_week,
           -remaining_days AS days_left
    FROM cohort_scorecard s
    WHERE family_code IS NOT NULL
), projections AS (
    SELECT *, completed + completed_last_week * days_left // 7 AS projected,
           greatest(target_count - projected, 0) AS shortfall
    FROM recent
)
SELECT *, row_number() OVER (PARTITION BY family_code ORDER BY shortfall DESC, days_left, product_id) AS shortfall_rank
FROM projections
