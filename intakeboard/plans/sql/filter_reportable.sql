-- uses: open_cohorts, named_cohorts
SELECT product_id, cohort_name FROM open_cohorts JOIN named_cohorts USING (product_id)
