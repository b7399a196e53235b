WITH classed AS (
    SELECT a.product_id, a.user_id, lower(a.applying_status) AS status,
           CASE WHEN u.user_id IS NULL THEN 'unknown'
                WHEN lower(user_role) = 'admin' OR lower(email) LIKE '%@staff.example' THEN 'staff'
                WHEN user_role IS NULL OR email IS NULL THEN 'incomplete'
                ELSE 'applicant' END AS kind
    FROM application a
    LEFT JOIN app_user u ON u.user_id = a.user_id
    WHERE a.product_id IS NOT NULL
)
SELECT product_id, count(*) AS application_rows,
       count(*) FILTER (kind = 'unknown') AS unknown_user_rows,
       count(*) FILTER (kind = 'staff') AS staff_rows,
       count(*) FILTER (kind = 'incomplete') AS incomplete_user_rows,
       count(*) FILTER (kind = 'applicant') - count(DISTINCT user_id) FILTER (kind = 'applicant') AS repeat_rows,
       count(DISTINCT user_id) FILTER (kind = 'applicant') AS applicants,
       count(DISTINCT user_id) FILTER (kind = 'applicant' AND status <> 'cancelled') AS live_applicants
FROM classed
GROUP BY product_id
