-- uses: cohort_messages, placeholder_messages
WITH messages AS (
    SELECT 1 AS part, 'cohort' AS section, row_number() OVER (ORDER BY cohort_name, product_id) AS place, message_text
    FROM cohort_messages
    UNION ALL
    SELECT 2, 'placeholder', row_number() OVER (ORDER BY display_order, family_code), message_text
    FROM placeholder_messages
    UNION ALL
    SELECT 3, 'notice', 1, 'Targets are now 3.3 times capacity.'
)
SELECT $today AS report_date, row_number() OVER (ORDER BY part, place) AS position, section,
       '#admissions' AS channel, 'report-bot' AS sender, message_text
FROM messages
