-- uses: counted_applications
SELECT product_id, min(product_name) AS cohort_name
FROM counted_applications
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND created_at < $cutoff
GROUP BY product_id
