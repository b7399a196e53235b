-- uses: counted_applications, last_forms
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, title) AS title_rank, title,
       count(*) AS applications, count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share,
       avg(idle_days) AS mean_idle_days
FROM counted_applications
JOIN last_forms USING (application_id)
WHERE product_id IS NOT NULL AND status = 'applying' AND title IS NOT NULL AND idle_days > 7
GROUP BY product_id, title
QUALIFY title_rank <= 3
