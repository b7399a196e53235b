-- uses: join_missing_families
SELECT family_code, display_order,
       chr(10) || '*' || display_name || '*' || chr(10) || '>:hammer_and_wrench:모집 준비중:hammer_and_wrench:'
           AS message_text
FROM join_missing_families
