-- uses: mailboxes
WITH duplicates AS (
    SELECT user_id, mailbox, min(user_id) OVER same AS main_user_id, count(*) OVER same AS accounts
    FROM mailboxes
    WINDOW same AS (PARTITION BY mailbox)
    QUALIFY accounts > 1
), shared AS (
    SELECT user_id, product_id
    FROM (SELECT DISTINCT mailbox, user_id, product_id FROM duplicates JOIN application USING (user_id))
    QUALIFY count(*) OVER (PARTITION BY mailbox, product_id) > 1
)
SELECT *, (SELECT count(product_id) FROM shared s WHERE s.user_id = d.user_id) AS shared_products FROM duplicates d
