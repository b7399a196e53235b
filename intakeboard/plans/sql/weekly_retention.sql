-- uses: counted_applications, activity
WITH newcomers AS (
    SELECT user_id, date_trunc('week', min(created_at) + INTERVAL 9 HOUR)::DATE AS first_week
    FROM counted_applications
    GROUP BY user_id
), visits AS (
    SELECT user_id, created_at AS active_at FROM counted_applications
    UNION ALL
    SELECT user_id, active_at FROM counted_applications JOIN activity USING (application_id)
), counted AS (
    SELECT first_week, date_diff('day', first_week, (active_at + INTERVAL 9 HOUR)::DATE) // 7 AS week_offset,
           count(DISTINCT user_id) AS active_users
    FROM newcomers
    JOIN visits USING (user_id)
    WHERE active_at + INTERVAL 9 HOUR >= first_week
    GROUP BY ALL
)
SELECT first_week, week_offset, new_users, active_users, active_users / new_users AS retention
FROM counted
JOIN (SELECT first_week, count(*) AS new_users FROM newcomers GROUP BY first_week) USING (first_week)
