SELECT * FROM product WHERE NOT regexp_matches(lower(product_name), 'test|테스트|copy|결제|빗썸')
