-- uses: family_applications
WITH labelled AS (
    SELECT user_id, status, family_code AS f, coalesce(lower(payment_type), 'unknown') AS p,
           coalesce(strftime(created_at + INTERVAL 9 HOUR, '%Y-%m'), 'unknown') AS m
    FROM family_applications
)
SELECT coalesce(f, 'ALL') AS family_code, coalesce(p, 'ALL') AS payment, coalesce(m, 'ALL') AS local_month,
       count(*) AS applications, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (status = 'submitted') AS submitted_users,
       count(DISTINCT user_id) FILTER (status = 'cancelled') AS cancelled_users
FROM labelled
GROUP BY CUBE (f, p, m)
HAVING count(*) > 0
