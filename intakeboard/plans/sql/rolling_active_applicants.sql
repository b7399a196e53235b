-- uses: counted_applications, activity
WITH spread AS (
    SELECT product_id, user_id, active_at::DATE AS day, unnest([0, 1, 2, 3, 4, 5, 6]) AS days_on
    FROM counted_applications
    JOIN activity USING (application_id)
    WHERE product_id IS NOT NULL
)
SELECT product_id, day + days_on AS activity_date,
       count(DISTINCT user_id) FILTER (days_on = 0) AS active_day, count(DISTINCT user_id) AS active_week
FROM spread
WHERE day + days_on <= $today
GROUP BY ALL
