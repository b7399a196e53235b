-- uses: previous_cohort_link
SELECT product_id, cohort_name, prev_name FROM previous_cohort_link
