SELECT a.*, u.user_name, u.user_role, u.email FROM application a JOIN app_user u ON u.user_id = a.user_id
