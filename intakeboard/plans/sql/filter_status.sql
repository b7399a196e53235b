-- uses: counted_applications
SELECT application_id, product_id,
       status = 'submitted' AS submitted, status <> 'cancelled' AS live, status = 'cancelled' AS cancelled
FROM counted_applications
WHERE status IS NOT NULL
