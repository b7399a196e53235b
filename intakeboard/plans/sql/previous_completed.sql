-- uses: previous_cohort_comparison
SELECT product_id, prev_product_id, prev_completed FROM previous_cohort_comparison
