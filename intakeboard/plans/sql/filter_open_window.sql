SELECT *
FROM product
WHERE date_trunc('day', apply_start_date) < $as_of
  AND apply_end_date::DATE >= ($as_of + INTERVAL 9 HOUR)::DATE
  AND date_trunc('day', service_start_date) > $as_of
