-- uses: silences, counted_applications
SELECT application_id, last_active_date,
       CASE WHEN last_active_date <= DATE '2024-01-02'
            THEN coalesce(resumed_date <= last_active_date + 28, false) END AS came_back
FROM silences
JOIN counted_applications USING (application_id)
WHERE last_active_date BETWEEN DATE '2023-12-01' AND DATE '2024-01-23'
  AND coalesce(resumed_date > last_active_date + 7, true)
