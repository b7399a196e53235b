SELECT *
FROM product
WHERE product_id IN (SELECT product_id FROM application WHERE lower(payment_type) = 'gov_funding')
