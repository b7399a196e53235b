-- uses: step_rows, last_steps
SELECT r.*
FROM step_rows r
JOIN last_steps l ON l.product_id = r.product_id AND l.last_step = r.step_order
WHERE r.status = 'submitted'
