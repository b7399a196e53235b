SELECT product_id,
       coalesce(list(f.family_code ORDER BY priority) FILTER (f.family_code IS NOT NULL), []) AS matched_families,
       arg_min(f.family_code, priority) AS family_code,
       arg_min(f.target_count, priority) AS target_count,
       arg_min(f.capacity, priority) AS capacity,
       round(arg_min(f.target_count, priority) / 2.5)::INTEGER AS red_below,
       coalesce(max(f.stall_offset), 0) AS stall_offset
FROM product
LEFT JOIN course_family f ON contains(product_name, keyword)
GROUP BY product_id
