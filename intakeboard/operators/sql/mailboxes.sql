WITH addresses AS (
    SELECT user_id, string_split(lower(trim(email, ' ')), '@') AS parts, split_part(parts[1], '+', 1) AS local_part
    FROM app_user
)
SELECT user_id, local_part || '@' || parts[2] AS mailbox
FROM addresses
WHERE len(parts) = 2 AND local_part <> '' AND parts[2] <> ''
