-- uses: previous_cohort_comparison
SELECT product_id, prev_product_id, prev_started FROM previous_cohort_comparison
