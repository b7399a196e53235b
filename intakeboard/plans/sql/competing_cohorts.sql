-- uses: counted_applications
WITH members AS (
    SELECT product_id, user_id, apply_start_date, apply_end_date, bool_or(status = 'submitted') AS submitted,
           count(*) OVER (PARTITION BY product_id) AS size
    FROM counted_applications
    JOIN product USING (product_id)
    WHERE status <> 'cancelled'
    GROUP BY product_id, user_id, apply_start_date, apply_end_date
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_users,
       count(*) FILTER (a.submitted AND b.submitted) AS submitted_both,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a
JOIN members b ON a.user_id = b.user_id AND a.product_id < b.product_id
WHERE a.apply_start_date <= b.apply_end_date AND b.apply_start_date <= a.apply_end_date
GROUP BY a.product_id, b.product_id, a.size, b.size
