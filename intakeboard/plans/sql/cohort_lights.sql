-- uses: cohort_funnel_counts, join_family_plan
SELECT product_id, family_code, completed, conversion_pct, target_count, capacity,
       round_even(1000 * completed / nullif(capacity, 0), 0) / 10 AS fill_pct,
       CASE WHEN completed < round(target_count / 2.5) THEN 'red'
            WHEN completed < target_count THEN 'yellow'
            WHEN completed >= target_count THEN 'green' END AS target_light,
       CASE WHEN fill_pct < 50 THEN 'red'
            WHEN fill_pct < 100 THEN 'yellow'
            WHEN fill_pct >= 100 THEN 'green' END AS capacity_light,
       CASE WHEN conversion_pct < 5 THEN 'red'
            WHEN conversion_pct <= 15 THEN 'yellow'
            ELSE 'green' END AS conversion_light
FROM cohort_funnel_counts
JOIN join_family_plan USING (product_id)
