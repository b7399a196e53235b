-- uses: counted_applications
WITH daily AS (
    SELECT product_id, (created_at + INTERVAL 23 HOUR)::DATE AS report_date,
           count(*) AS started, count(DISTINCT user_id) AS users
    FROM counted_applications
    WHERE product_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), judged AS (
    FROM daily QUALIFY report_date >= min(report_date) OVER (PARTITION BY product_id) + 7
)
SELECT j.product_id, j.report_date, j.started, median(coalesce(d.started, 0))::BIGINT AS baseline, j.users
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS days_back FROM judged) j
LEFT JOIN daily d ON d.product_id = j.product_id AND d.report_date = j.report_date - j.days_back
GROUP BY j.product_id, j.report_date, j.started, j.users
HAVING j.started >= 10 AND j.started > 3 * baseline
