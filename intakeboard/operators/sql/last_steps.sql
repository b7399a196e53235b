SELECT product_id, max(step_order) AS last_step
FROM application_step
WHERE product_id IS NOT NULL
GROUP BY product_id
