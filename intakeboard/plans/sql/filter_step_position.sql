-- uses: step_rows, stall_threshold
SELECT application_id, product_id, step_order, handed_in_at,
       step_order = last_step AS at_last_step, step_order < threshold AS below_threshold
FROM step_rows
JOIN stall_threshold USING (product_id)
WHERE step_order = last_step OR step_order < threshold
