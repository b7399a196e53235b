-- uses: family_applications, silences
WITH judged AS (
    SELECT family_code, application_id, resumed_date, unnest([3, 7, 14, 30]) AS idle_limit,
           date_diff('day', last_active_date, coalesce(resumed_date, $today)) AS days
    FROM silences
    JOIN family_applications USING (application_id)
), counted AS (
    SELECT family_code, idle_limit, count(*) FILTER (days > idle_limit) AS silences,
           count(resumed_date) FILTER (days > idle_limit) AS resumed,
           count(DISTINCT application_id) FILTER (days > idle_limit) AS applications
    FROM judged
    GROUP BY family_code, idle_limit
)
SELECT *, resumed / nullif(silences, 0) AS recovery_rate FROM counted
