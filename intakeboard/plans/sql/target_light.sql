-- uses: cohort_lights
SELECT product_id, completed, target_count, target_light FROM cohort_lights
