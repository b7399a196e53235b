-- uses: counted_applications, product_families
SELECT a.*, coalesce(p.family_code, 'none') AS family_code
FROM counted_applications a
LEFT JOIN product_families p ON p.product_id = a.product_id
