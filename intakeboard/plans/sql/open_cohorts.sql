-- uses: filter_open_window, filter_name_blocklist, join_funded_cohorts, cohort_day_counters
SELECT product_id, product_name, apply_start_date, elapsed_days, remaining_days
FROM (FROM filter_open_window INTERSECT FROM filter_name_blocklist INTERSECT FROM join_funded_cohorts)
JOIN cohort_day_counters USING (product_id)
QUALIFY row_number() OVER (PARTITION BY lower(product_name) ORDER BY product_id) = 1
