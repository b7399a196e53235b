-- uses: cohort_lights
SELECT product_id, conversion_pct, conversion_light FROM cohort_lights
