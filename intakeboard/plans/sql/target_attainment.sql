-- uses: product_families, filter_name_blocklist, user_completions
WITH closed AS (
    SELECT family_code, capacity, target_count,
           (SELECT count(*) FROM user_completions c WHERE c.product_id = p.product_id AND completed_at < $cutoff)
               AS completed
    FROM product_families p
    SEMI JOIN filter_name_blocklist USING (product_id)
    WHERE capacity IS NOT NULL AND apply_end_date < $today
)
SELECT family_code, count(*) AS cohorts,
       count(*) FILTER (completed >= capacity) AS seats_filled,
       count(*) FILTER (completed >= target_count) AS target_met,
       sum(completed) / nullif(sum(capacity), 0) AS completed_per_seat,
       sum(target_count) / nullif(sum(capacity), 0) AS target_per_seat
FROM closed
GROUP BY family_code
