-- uses: named_cohorts
WITH numbered AS (
    SELECT *, try_cast(regexp_extract(cohort_name, '^[^0-9]*([0-9]{1,18})[^0-9]*$', 1) AS BIGINT) AS intake,
           coalesce((SELECT arg_min(stride, priority) FROM course_family WHERE contains(cohort_name, keyword)), 1)
               AS stride
    FROM named_cohorts
), named AS (
    SELECT *,
           CASE WHEN intake <> 1 THEN regexp_replace(cohort_name, '[0-9]+', (intake - stride)::VARCHAR) END AS prev_name
    FROM numbered
), linked AS (
    SELECT *,
           (SELECT min(p.product_id) FROM product p WHERE lower(p.product_name) = lower(prev_name)) AS prev_product_id
    FROM named
)
SELECT product_id, cohort_name, stride,
       CASE WHEN intake IS NULL THEN 'unparsed'
            WHEN intake = 1 THEN 'first'
            WHEN prev_product_id IS NULL THEN 'missing'
            ELSE 'found' END AS prev_status,
       prev_name, prev_product_id,
       CASE WHEN prev_product_id IS NOT NULL THEN (
           SELECT count(DISTINCT user_id) FROM counted_applications a
           WHERE a.product_id = prev_product_id AND status <> 'cancelled'
       ) END AS prev_started
FROM linked
