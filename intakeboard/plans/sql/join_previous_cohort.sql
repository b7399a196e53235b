-- uses: previous_cohort_link, open_cohorts
SELECT product_id, cohort_name, prev_status, prev_product_id
FROM previous_cohort_link
JOIN open_cohorts USING (product_id)
