-- uses: cohort_lights
SELECT product_id, capacity, fill_pct, capacity_light FROM cohort_lights
