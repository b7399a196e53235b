-- uses: counted_applications
SELECT application_id, product_id, created_at, created_at < TIMESTAMP '2024-01-30 01:00:00' AS before_yesterday
FROM counted_applications
WHERE created_at < $cutoff
