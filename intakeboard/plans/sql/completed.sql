-- uses: cohort_funnel_counts
SELECT product_id, completed FROM cohort_funnel_counts
