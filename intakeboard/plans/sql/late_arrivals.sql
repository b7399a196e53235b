WITH arrivals AS (
    SELECT 'application' AS table_name, application_id AS id, (created_at + INTERVAL 23 HOUR)::DATE AS due
    FROM application
    UNION ALL
    SELECT 'application_form_submission', form_id, (submitted_at + INTERVAL 23 HOUR)::DATE
    FROM application_form_submission
), runs AS (
    SELECT *, (row_number() OVER (PARTITION BY table_name ORDER BY id) - 1) // 32 AS run
    FROM arrivals
    WHERE due IS NOT NULL
), clocks AS (
    SELECT table_name, run + 1 AS run, list(due ORDER BY due)[25] AS arrived FROM runs GROUP BY ALL
), delays AS (
    SELECT table_name, greatest(arrived - due, 0) AS reports_missed FROM runs LEFT JOIN clocks USING (table_name, run)
)
SELECT table_name, reports_missed, count(*) AS row_count,
       sum(row_count) OVER (PARTITION BY table_name ORDER BY reports_missed)
           / sum(row_count) OVER (PARTITION BY table_name) AS cumulative_share
FROM delays
GROUP BY table_name, reports_missed
