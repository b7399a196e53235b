-- uses: cohort_funnel_counts
SELECT product_id, cohort_name, started FROM cohort_funnel_counts
