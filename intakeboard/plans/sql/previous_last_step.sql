-- uses: previous_cohort_comparison
SELECT product_id, prev_product_id, prev_last_step FROM previous_cohort_comparison
