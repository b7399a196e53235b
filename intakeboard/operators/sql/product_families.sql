SELECT p.*, coalesce(f.family_code, 'none') AS family_code, f.target_count, f.capacity
FROM product p
LEFT JOIN course_family f ON contains(p.product_name, f.keyword)
QUALIFY row_number() OVER (PARTITION BY p.product_id ORDER BY f.priority) = 1
