-- uses: family_applications
WITH stops AS (
    FROM application_form_submission
    WHERE title IS NOT NULL AND submitted_at IS NOT NULL
    QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY application_id ORDER BY submitted_at, form_id)
), routes AS (
    SELECT application_id, string_agg(title, ' > ' ORDER BY submitted_at, form_id) AS form_path
    FROM stops
    GROUP BY application_id
)
SELECT family_code, row_number() OVER (PARTITION BY family_code ORDER BY count(*) DESC, form_path) AS path_rank,
       form_path, count(*) AS applications, count(*) FILTER (status = 'submitted') AS submitted
FROM routes
JOIN family_applications USING (application_id)
GROUP BY family_code, form_path
QUALIFY path_rank <= 20
