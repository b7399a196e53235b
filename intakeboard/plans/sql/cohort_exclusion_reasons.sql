-- uses: open_cohorts, named_cohorts
SELECT product_id,
       CASE WHEN apply_start_date IS NULL OR apply_end_date IS NULL OR service_start_date IS NULL THEN 'undated'
            WHEN apply_start_date::DATE > $today THEN 'not_yet_open'
            WHEN apply_end_date::DATE < $today THEN 'closed'
            WHEN service_start_date::DATE <= $today THEN 'course_started'
            WHEN product_id NOT IN (SELECT product_id FROM filter_name_blocklist) THEN 'blocked_name'
            WHEN product_id NOT IN (SELECT product_id FROM join_funded_cohorts) THEN 'unfunded'
            WHEN product_id NOT IN (SELECT product_id FROM open_cohorts) THEN 'same_name'
            WHEN product_id NOT IN (SELECT product_id FROM named_cohorts) THEN 'no_applicants'
            ELSE 'reported' END AS verdict
FROM product
