-- uses: counted_applications
SELECT a.*, s.step_id, s.step_order, s.product_id AS step_product_id, h.created_at AS handed_in_at
FROM counted_applications a
JOIN application_step_submission h ON h.application_id = a.application_id
JOIN application_step s ON s.step_id = h.step_id
