SELECT product_id,
       date_diff('day', apply_start_date::DATE, $today) AS elapsed_days,
       date_diff('day', apply_end_date::DATE, $today) AS remaining_days
FROM product
