-- uses: catalogue_links, counted_applications
WITH RECURSIVE chain AS (
    SELECT product_id, product_id AS ancestor_id, 0::BIGINT AS depth FROM product
    UNION ALL
    SELECT c.product_id, l.prev_product_id, c.depth + 1
    FROM chain c
    JOIN catalogue_links l ON l.product_id = c.ancestor_id
), counts AS (
    SELECT product_id AS ancestor_id, count(*) AS own FROM counted_applications GROUP BY product_id
)
SELECT product_id, max(ancestor_id) FILTER (depth = 1) AS prev_product_id,
       arg_max(ancestor_id, depth) AS root_product_id,
       max(depth) AS depth, coalesce(max(own) FILTER (depth = 0), 0) AS applications,
       coalesce(sum(own), 0)::BIGINT AS lineage_applications
FROM chain
LEFT JOIN counts USING (ancestor_id)
GROUP BY product_id
