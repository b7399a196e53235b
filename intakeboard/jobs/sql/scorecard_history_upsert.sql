SELECT report_date, product_id, cohort_name, started, started_delta, completed, completed_delta,
       cancelled, stalled, conversion_pct, target_light
FROM (
    SELECT DATE '2024-01-25' AS report_date, * FROM {cohort_scorecard at 2024-01-25 06:00}
    UNION ALL SELECT DATE '2024-01-26', * FROM {cohort_scorecard at 2024-01-26 06:00}
    UNION ALL SELECT DATE '2024-01-27', * FROM {cohort_scorecard at 2024-01-27 06:00}
    UNION ALL SELECT DATE '2024-01-28', * FROM {cohort_scorecard at 2024-01-28 06:00}
    UNION ALL SELECT DATE '2024-01-29', * FROM {cohort_scorecard at 2024-01-29 06:00}
    UNION ALL SELECT DATE '2024-01-30', * FROM {cohort_scorecard at 2024-01-30 06:00}
    UNION ALL SELECT DATE '2024-01-31', * FROM {cohort_scorecard at 2024-01-31 06:00}
)
