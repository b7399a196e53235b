-- uses: filter_reportable
SELECT family_code, EXISTS (FROM filter_reportable c WHERE contains(c.cohort_name, f.keyword)) AS present
FROM course_family f
