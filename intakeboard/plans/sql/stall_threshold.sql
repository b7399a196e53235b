-- uses: named_cohorts, last_steps
SELECT product_id, cohort_name, last_step,
       last_step - coalesce((SELECT max(stall_offset) FROM course_family WHERE contains(cohort_name, keyword)), 0)
           AS threshold
FROM named_cohorts
LEFT JOIN last_steps USING (product_id)
