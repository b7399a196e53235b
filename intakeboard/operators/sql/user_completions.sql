-- uses: completing_rows
SELECT product_id, user_id, min(handed_in_at) AS completed_at
FROM completing_rows
WHERE handed_in_at IS NOT NULL
GROUP BY product_id, user_id
