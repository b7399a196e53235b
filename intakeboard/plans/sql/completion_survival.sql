-- uses: completing_rows, product_families
WITH finished AS (
    SELECT application_id, min(handed_in_at)::DATE AS completed_on FROM completing_rows GROUP BY application_id
), watched AS (
    SELECT family_code, completed_on IS NOT NULL AS completes,
           greatest(0, date_diff('day', created_at::DATE,
                                 coalesce(completed_on, least(apply_end_date::DATE, $today)))) AS duration
    FROM counted_applications
    JOIN product_families USING (product_id)
    LEFT JOIN finished USING (application_id)
    WHERE created_at IS NOT NULL AND apply_end_date IS NOT NULL
), days AS (
    SELECT d.family_code, day_number, count(*) AS at_risk,
           count(*) FILTER (completes AND duration = day_number) AS completions
    FROM (SELECT DISTINCT family_code, duration AS day_number FROM watched WHERE completes) d
    JOIN watched w ON w.family_code = d.family_code AND w.duration >= d.day_number
    GROUP BY d.family_code, day_number
)
SELECT *, product(1 - completions / at_risk) OVER (PARTITION BY family_code ORDER BY day_number) AS still_unfinished
FROM days
