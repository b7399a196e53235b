-- uses: user_completions, product_families
SELECT product_id, user_id, completed_at,
       row_number() OVER (PARTITION BY product_id ORDER BY completed_at, user_id) AS queue_position,
       CASE WHEN capacity IS NULL THEN NULL
            WHEN queue_position <= capacity THEN 'within_capacity'
            WHEN queue_position <= target_count THEN 'within_target'
            ELSE 'beyond_target' END AS band
FROM user_completions
LEFT JOIN product_families USING (product_id)
