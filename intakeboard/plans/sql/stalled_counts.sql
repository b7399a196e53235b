-- uses: stall_threshold, stalled_users
SELECT t.*, (SELECT count(*) FROM stalled_users u WHERE u.product_id = t.product_id) AS stalled
FROM stall_threshold t
