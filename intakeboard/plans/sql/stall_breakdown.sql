-- uses: stalled_users
WITH people AS (
    SELECT product_id, user_id, count(*) FILTER (status = 'submitted') > 0 AS has_submitted,
           count(*) FILTER (status = 'cancelled') = count(*) AS has_left
    FROM stalled_users
    JOIN counted_applications USING (product_id, user_id)
    GROUP BY product_id, user_id
)
SELECT product_id, count(*) AS stalled, count(*) FILTER (has_submitted) AS submitted,
       count(*) FILTER (has_left) AS cancelled, count(*) FILTER (NOT has_submitted AND NOT has_left) AS unfinished
FROM people
GROUP BY product_id
