-- uses: counted_applications, product_families
WITH moved AS (
    SELECT user_id, lag(family_code) OVER history AS from_family, family_code AS to_family,
           date_diff('microsecond', lag(created_at) OVER history, created_at) / 86400e6 AS days
    FROM counted_applications
    JOIN product_families USING (product_id)
    WHERE created_at IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY created_at, application_id)
    QUALIFY lag(product_id) OVER history <> product_id
)
SELECT from_family, to_family, count(*) AS moves, count(DISTINCT user_id) AS users, avg(days) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_family) AS share
FROM moved
GROUP BY from_family, to_family
