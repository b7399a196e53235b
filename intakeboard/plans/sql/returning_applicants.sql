-- uses: catalogue_links, counted_applications
WITH members AS (
    SELECT product_id, user_id, count(*) FILTER (status = 'submitted') > 0 AS submitted
    FROM counted_applications
    GROUP BY product_id, user_id
)
SELECT l.product_id, l.prev_product_id, count(earlier.user_id) AS prev_unfinished, count(later.user_id) AS returned,
       count(*) FILTER (later.submitted) AS returned_submitted,
       count(later.user_id) / nullif(count(earlier.user_id), 0) AS return_rate
FROM catalogue_links l
LEFT JOIN members earlier ON earlier.product_id = l.prev_product_id AND NOT earlier.submitted
LEFT JOIN members later ON later.product_id = l.product_id AND later.user_id = earlier.user_id
GROUP BY l.product_id, l.prev_product_id
