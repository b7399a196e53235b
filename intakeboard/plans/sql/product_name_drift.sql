WITH drifted AS (
    SELECT product_id, a.product_name AS copied_name, p.product_name AS catalogue_name,
           count(*) AS applications, min(created_at) AS first_at, max(created_at) AS last_at
    FROM application a
    JOIN product p USING (product_id)
    WHERE a.product_name IS NOT NULL AND a.product_name IS DISTINCT FROM p.product_name
    GROUP BY ALL
)
SELECT *,
       regexp_replace(copied_name, '[^0-9]', '', 'g') <> regexp_replace(coalesce(catalogue_name, ''), '[^0-9]', '', 'g')
           AS changes_number,
       (SELECT min(priority) FROM course_family WHERE contains(copied_name, keyword)) IS DISTINCT FROM
       (SELECT min(priority) FROM course_family WHERE contains(coalesce(catalogue_name, ''), keyword)) AS changes_family
FROM drifted
