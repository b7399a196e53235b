-- uses: cohort_funnel_counts
SELECT product_id, started_yesterday FROM cohort_funnel_counts
