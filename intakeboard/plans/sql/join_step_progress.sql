-- uses: step_rows
SELECT application_id, user_id, product_id, step_id, step_order, handed_in_at FROM step_rows
