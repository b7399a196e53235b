-- uses: step_rows, last_steps
WITH people AS (
    SELECT product_id, user_id, list(step_order) AS orders, max(step_order) AS furthest
    FROM step_rows
    WHERE step_product_id = product_id AND step_order IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT product_id, step_order,
           count(*) FILTER (list_contains(orders, step_order)) AS handed_in,
           count(*) FILTER (furthest >= step_order) AS reached,
           count(*) FILTER (furthest = step_order) AS stopped_here
    FROM (SELECT DISTINCT product_id, step_order FROM application_step WHERE step_order IS NOT NULL)
    LEFT JOIN people USING (product_id)
    GROUP BY product_id, step_order
)
SELECT c.*, CASE WHEN step_order < last_step THEN (reached - stopped_here) / nullif(reached, 0) END AS continue_rate
FROM counted c
JOIN last_steps USING (product_id)
