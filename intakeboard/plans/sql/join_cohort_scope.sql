-- uses: filter_staff, open_cohorts
SELECT * FROM filter_staff WHERE product_id IN (SELECT product_id FROM open_cohorts)
