WITH numbered AS (
    SELECT *, try_cast(regexp_extract(product_name, '^[^0-9]*([0-9]{1,18})[^0-9]*$', 1) AS BIGINT) AS intake
    FROM product
)
SELECT n.product_id, min(p.product_id) AS prev_product_id
FROM numbered n
JOIN product p ON lower(p.product_name) = lower(regexp_replace(n.product_name, '[0-9]+', (n.intake - 1)::VARCHAR))
WHERE n.intake > 1
GROUP BY n.product_id
