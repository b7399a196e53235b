-- uses: cohort_funnel_counts
SELECT product_id, completed_yesterday FROM cohort_funnel_counts
