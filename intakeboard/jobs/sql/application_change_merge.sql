SELECT *, NULL::BIGINT AS last_change_id
FROM application
WHERE application_id NOT IN (SELECT application_id FROM application_change)
UNION ALL
SELECT application_id, user_id, product_id, product_name, payment_type, applying_status, created_at, change_id
FROM application_change
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY change_id DESC) = 1 AND change_kind <> 'delete'
