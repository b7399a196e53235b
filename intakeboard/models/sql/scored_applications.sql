-- uses: counted_applications
SELECT application_id, product_id, apply_end_date < $today AS closed,
       status IS NOT DISTINCT FROM 'submitted' AS submitted
FROM counted_applications
JOIN product USING (product_id)
WHERE created_at IS NOT NULL AND apply_end_date >= DATE '2023-11-01'
