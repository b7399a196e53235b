WITH due AS (
    FROM application_change
    WHERE changed_at < $as_of + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY change_id DESC) = 1
), merged AS (
    FROM application WHERE application_id NOT IN (SELECT application_id FROM due)
    UNION ALL
    SELECT * EXCLUDE (change_id, change_kind, changed_at) FROM due WHERE change_kind <> 'delete'
)
SELECT product_id, cohort_name, remaining_days, started, started_delta, completed, completed_delta,
       cancelled, stalled, conversion_pct, target_light, prev_started, prev_completed
FROM (WITH application AS (FROM merged) FROM {cohort_scorecard at 2024-02-01 06:00})
