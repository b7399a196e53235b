-- uses: step_rows
WITH firsts AS (
    SELECT application_id, product_id, created_at, step_order, min(handed_in_at) AS first_at
    FROM step_rows
    WHERE step_product_id = product_id AND step_order IS NOT NULL AND handed_in_at IS NOT NULL
    GROUP BY ALL
), waited AS (
    SELECT product_id, step_order,
           date_diff('microsecond', lag(first_at, 1, created_at) OVER in_order, first_at) / 3600e6 AS hours
    FROM firsts
    WINDOW in_order AS (PARTITION BY application_id ORDER BY step_order)
)
SELECT product_id, step_order, count(*) AS waits, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM waited
WHERE hours >= 0
GROUP BY ALL
