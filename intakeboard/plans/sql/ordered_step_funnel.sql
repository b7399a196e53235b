-- uses: step_rows
WITH RECURSIVE stages AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY step_order) AS stage
    FROM (SELECT DISTINCT product_id, step_order FROM application_step)
    WHERE product_id IS NOT NULL AND step_order IS NOT NULL
), events AS (
    SELECT application_id, stage, handed_in_at
    FROM step_rows
    JOIN stages USING (product_id, step_order)
    WHERE step_product_id = product_id AND handed_in_at <= created_at + INTERVAL 336 HOUR
), walks AS (
    SELECT application_id, product_id, 0::BIGINT AS stage, created_at AS reached_at
    FROM counted_applications
    WHERE created_at IS NOT NULL
    UNION
    SELECT w.application_id, w.product_id, e.stage, e.handed_in_at
    FROM walks w
    JOIN events e ON e.application_id = w.application_id AND e.stage = w.stage + 1 AND e.handed_in_at >= w.reached_at
), counts AS (
    SELECT product_id, stage, count(DISTINCT application_id) AS applications FROM walks GROUP BY ALL
)
SELECT s.product_id, s.stage, s.step_order,
       coalesce(e.applications, 0) AS entered, coalesce(r.applications, 0) AS reached
FROM stages s
LEFT JOIN counts e ON e.product_id = s.product_id AND e.stage = 0
LEFT JOIN counts r ON r.product_id = s.product_id AND r.stage = s.stage
