-- uses: counted_applications
WITH RECURSIVE members AS (
    SELECT DISTINCT product_id, user_id FROM counted_applications JOIN product USING (product_id)
), linked AS (
    SELECT a.product_id, b.product_id AS other_id
    FROM members a
    JOIN members b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
    HAVING count(*) >= 2
), reach AS (
    SELECT product_id, product_id AS origin
    FROM product
    WHERE product_id NOT IN (SELECT product_id FROM linked WHERE other_id < product_id)
    UNION
    SELECT other_id, origin FROM reach JOIN linked USING (product_id) WHERE origin < other_id
), grouped AS (
    SELECT product_id, min(origin) AS group_id FROM reach GROUP BY product_id
), sizes AS (
    SELECT group_id, count(DISTINCT product_id) AS group_products, count(DISTINCT user_id) AS group_users
    FROM grouped
    LEFT JOIN members USING (product_id)
    GROUP BY group_id
)
SELECT product_id, group_id, group_products, group_users,
       (SELECT count(*) FROM linked l WHERE l.product_id = g.product_id) AS links
FROM grouped g
JOIN sizes USING (group_id)
