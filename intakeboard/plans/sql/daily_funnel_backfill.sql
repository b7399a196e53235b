-- uses: user_completions
WITH events AS (
    SELECT product_id, (created_at + INTERVAL 23 HOUR)::DATE AS report_date, 'start' AS kind FROM counted_applications
    UNION ALL
    SELECT product_id, (completed_at + INTERVAL 23 HOUR)::DATE, 'completion' FROM user_completions
), days AS (
    SELECT product_id,
           unnest(generate_series(min(e.report_date), max(e.report_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM events e
    WHERE product_id IS NOT NULL AND e.report_date <= $today
    GROUP BY product_id
), deltas AS (
    SELECT product_id, report_date, count(*) FILTER (kind = 'start') AS started_delta,
           count(*) FILTER (kind = 'completion') AS completed_delta
    FROM days
    LEFT JOIN events USING (product_id, report_date)
    GROUP BY ALL
)
SELECT product_id, report_date, (sum(started_delta) OVER so_far)::BIGINT AS started, started_delta,
       (sum(completed_delta) OVER so_far)::BIGINT AS completed, completed_delta
FROM deltas
WINDOW so_far AS (PARTITION BY product_id ORDER BY report_date)
