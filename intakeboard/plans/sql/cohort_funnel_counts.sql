-- uses: named_cohorts, completing_rows
WITH applied AS (
    SELECT product_id,
           count(*) FILTER (created_at < $cutoff) AS started,
           count(*) FILTER (created_at < $cutoff - INTERVAL 1 DAY) AS started_yesterday,
           count(DISTINCT user_id) FILTER (status = 'cancelled') AS cancelled
    FROM counted_applications
    GROUP BY product_id
), finished AS (
    SELECT product_id,
           count(DISTINCT user_id) FILTER (handed_in_at < $cutoff) AS completed,
           count(DISTINCT user_id) FILTER (handed_in_at < $cutoff - INTERVAL 1 DAY) AS completed_yesterday
    FROM named_cohorts
    LEFT JOIN completing_rows USING (product_id)
    GROUP BY product_id
)
SELECT product_id, cohort_name,
       started, started_yesterday, started - started_yesterday AS started_delta,
       completed, completed_yesterday, completed - completed_yesterday AS completed_delta,
       cancelled, round_even(1000 * completed / started, 0) / 10 AS conversion_pct
FROM named_cohorts
JOIN applied USING (product_id)
JOIN finished USING (product_id)
