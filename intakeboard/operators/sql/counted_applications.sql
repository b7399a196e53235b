SELECT a.*, lower(a.applying_status) AS status
FROM application a
JOIN app_user u USING (user_id)
WHERE lower(u.user_role) <> 'admin' AND lower(u.email) NOT LIKE '%@staff.example'
