-- uses: named_cohorts
WITH numbered AS (
    SELECT *, regexp_extract_all(cohort_name, '[0-9]+') AS runs,
           CASE WHEN len(runs) = 1 AND length(runs[1]) <= 18 THEN try_cast(runs[1] AS BIGINT) END AS intake,
           CASE WHEN intake <> 1 THEN replace(cohort_name, runs[1], (intake - 1)::VARCHAR) END AS sought
    FROM named_cohorts
), linked AS (
    SELECT *, (SELECT min(p.product_id) FROM product p WHERE lower(p.product_name) = lower(sought)) AS prev_product_id
    FROM numbered
)
SELECT product_id, cohort_name,
       CASE WHEN intake IS NULL THEN 'unparsed'
            WHEN intake = 1 THEN 'first'
            WHEN prev_product_id IS NULL THEN 'missing'
            ELSE 'found' END AS prev_status,
       CASE WHEN intake IS NULL AND len(runs) > 0 THEN cohort_name ELSE sought END AS prev_name,
       prev_product_id
FROM linked
