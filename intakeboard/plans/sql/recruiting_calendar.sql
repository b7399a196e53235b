-- uses: filter_name_blocklist
WITH calendar AS (
    SELECT family_code, keyword,
           unnest(generate_series(DATE '2023-01-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS calendar_date
    FROM course_family
), counted AS (
    SELECT family_code, calendar_date, count(product_id) AS open_products,
           count(*) FILTER (apply_start_date::DATE = calendar_date) AS opening,
           count(*) FILTER (apply_end_date::DATE = calendar_date) AS closing
    FROM calendar
    LEFT JOIN filter_name_blocklist
        ON contains(product_name, keyword) AND calendar_date BETWEEN apply_start_date::DATE AND apply_end_date::DATE
    GROUP BY family_code, calendar_date
)
SELECT *, date_diff('day', coalesce(max(calendar_date) FILTER (open_products > 0) OVER so_far, DATE '2022-12-31'),
                    calendar_date) AS gap_days
FROM counted
WINDOW so_far AS (PARTITION BY family_code ORDER BY calendar_date)
