-- uses: cohort_funnel_counts
SELECT product_id, conversion_pct FROM cohort_funnel_counts
