-- uses: catalogue_links, completing_rows
WITH counts AS (
    SELECT product_id,
           (SELECT count(DISTINCT user_id) FROM counted_applications a
            WHERE a.product_id = p.product_id AND status <> 'cancelled') AS users,
           (SELECT count(DISTINCT user_id) FROM completing_rows r WHERE r.product_id = p.product_id) AS completed
    FROM product p
), pairs AS (
    SELECT l.*, c.users, c.completed, p.users AS prev_users, p.completed AS prev_completed,
           c.completed / nullif(c.users, 0) - p.completed / nullif(p.users, 0) AS rate_change,
           (c.completed + p.completed) / nullif(c.users + p.users, 0) AS pooled
    FROM catalogue_links l
    JOIN counts c ON c.product_id = l.product_id
    JOIN counts p ON p.product_id = l.prev_product_id
)
SELECT * EXCLUDE (pooled),
       CASE WHEN rate_change IS NOT NULL AND pooled > 0 AND pooled < 1
            THEN rate_change / sqrt(pooled * (1 - pooled) * (1 / users + 1 / prev_users)) END AS z_score
FROM pairs
