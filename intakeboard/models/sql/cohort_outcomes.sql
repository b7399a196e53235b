-- uses: counted_applications
SELECT product_id, apply_end_date < $today AS closed,
       count(DISTINCT user_id) FILTER (status = 'submitted') AS submitted_users,
       apply_end_date < DATE '2023-11-01' AS past
FROM product
LEFT JOIN counted_applications USING (product_id)
WHERE apply_end_date IS NOT NULL AND apply_start_date <= $as_of - INTERVAL 14 DAY
GROUP BY product_id, apply_end_date
