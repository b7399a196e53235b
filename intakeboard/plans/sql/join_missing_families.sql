-- uses: family_presence
SELECT family_code, display_name, display_order
FROM course_family
JOIN family_presence USING (family_code)
WHERE NOT present
