-- uses: catalogue_links, counted_applications
WITH arrivals AS (
    SELECT product_id, date_diff('day', apply_start_date::DATE, created_at::DATE) AS day_number
    FROM counted_applications
    JOIN product USING (product_id)
), days AS (
    SELECT l.product_id,
           unnest(generate_series(0, date_diff('day', p.apply_start_date::DATE,
                                               least(p.apply_end_date::DATE, $today)))) AS day_number,
           l.prev_product_id
    FROM catalogue_links l
    JOIN product p ON p.product_id = l.product_id
    JOIN product q ON q.product_id = l.prev_product_id
    WHERE p.apply_end_date IS NOT NULL AND q.apply_start_date IS NOT NULL
), counted AS (
    SELECT *,
           (SELECT count(*) FROM arrivals a WHERE a.product_id = d.product_id AND a.day_number <= d.day_number)
               AS started,
           (SELECT count(*) FROM arrivals a WHERE a.product_id = d.prev_product_id AND a.day_number <= d.day_number)
               AS prev_started
    FROM days d
)
SELECT *, started / nullif(prev_started, 0) AS pace FROM counted
