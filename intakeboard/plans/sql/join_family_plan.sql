-- uses: named_cohorts
SELECT c.product_id, c.cohort_name, f.family_code, f.target_count, f.capacity
FROM named_cohorts c
LEFT JOIN course_family f ON contains(c.cohort_name, f.keyword)
QUALIFY row_number() OVER (PARTITION BY c.product_id ORDER BY f.priority) = 1
