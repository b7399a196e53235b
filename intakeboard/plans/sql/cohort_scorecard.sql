-- uses: open_cohorts, cohort_funnel_counts, stalled_counts, cohort_lights, previous_cohort_comparison
SELECT product_id, f.cohort_name, family_code, elapsed_days, remaining_days,
       started, started_yesterday, started_delta, f.completed, completed_yesterday, completed_delta,
       cancelled, stalled, f.conversion_pct,
       target_count, capacity, fill_pct, target_light, capacity_light, conversion_light,
       prev_status, prev_product_id, prev_started, prev_completed, prev_conversion_pct
FROM open_cohorts
JOIN cohort_funnel_counts f USING (product_id)
JOIN stalled_counts USING (product_id)
JOIN cohort_lights USING (product_id)
JOIN previous_cohort_comparison USING (product_id)
