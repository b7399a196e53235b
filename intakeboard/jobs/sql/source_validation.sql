WITH findings (check_name, failed) AS (
    SELECT 'application_user', NOT EXISTS (FROM app_user t WHERE t.user_id = r.user_id) FROM application r
    UNION ALL
    SELECT 'application_product', NOT EXISTS (FROM product t WHERE t.product_id = r.product_id) FROM application r
    UNION ALL
    SELECT 'step_product', NOT EXISTS (FROM product t WHERE t.product_id = r.product_id) FROM application_step r
    UNION ALL
    SELECT 'submission_application', NOT EXISTS (FROM application t WHERE t.application_id = r.application_id)
    FROM application_step_submission r
    UNION ALL
    SELECT 'submission_step', NOT EXISTS (FROM application_step t WHERE t.step_id = r.step_id)
    FROM application_step_submission r
    UNION ALL
    SELECT 'form_application', NOT EXISTS (FROM application t WHERE t.application_id = r.application_id)
    FROM application_form_submission r
    UNION ALL
    SELECT 'user_fields', user_role IS NULL OR email IS NULL FROM app_user
    UNION ALL
    SELECT 'product_dates', service_start_date IS NULL OR coalesce(apply_start_date > apply_end_date, true) FROM product
    UNION ALL
    SELECT 'product_names', product_name IS NULL OR count(*) OVER (PARTITION BY lower(product_name)) > 1 FROM product
    UNION ALL
    SELECT 'step_orders', step_order IS NULL OR count(product_id) OVER (PARTITION BY product_id, step_order) > 1
    FROM application_step
    UNION ALL
    SELECT 'application_status', coalesce(lower(applying_status) NOT IN ('applying', 'submitted', 'cancelled'), true)
    FROM application
    UNION ALL
    SELECT 'submission_copies', row_number() OVER (PARTITION BY application_id, step_id, created_at) > 1
    FROM application_step_submission
), checks (check_name) AS (
    VALUES ('application_user'), ('application_product'), ('step_product'), ('submission_application'),
           ('submission_step'), ('form_application'), ('user_fields'), ('product_dates'), ('product_names'),
           ('step_orders'), ('application_status'), ('submission_copies')
)
SELECT check_name, count(failed) AS rows_checked, count(*) FILTER (failed) AS rows_failed
FROM checks
LEFT JOIN findings USING (check_name)
GROUP BY check_name
