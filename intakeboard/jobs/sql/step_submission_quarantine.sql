SELECT h.*,
       CASE WHEN h.application_id IS NULL OR h.step_id IS NULL OR h.created_at IS NULL THEN 'incomplete'
            WHEN a.application_id IS NULL THEN 'unknown_application'
            WHEN s.step_id IS NULL THEN 'unknown_step'
            WHEN s.product_id <> a.product_id THEN 'foreign_step'
            WHEN h.created_at < a.created_at THEN 'before_application'
            WHEN h.created_at > $as_of THEN 'future'
            ELSE 'clean' END AS verdict
FROM (SELECT application_id, step_id, created_at, count(*) AS copies FROM application_step_submission GROUP BY ALL) h
LEFT JOIN application a ON a.application_id = h.application_id
LEFT JOIN application_step s ON s.step_id = h.step_id
