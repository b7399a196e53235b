-- uses: cohort_funnel_counts
SELECT product_id, started_delta, completed_delta FROM cohort_funnel_counts
