-- uses: cohort_funnel_counts
SELECT product_id, cancelled FROM cohort_funnel_counts
