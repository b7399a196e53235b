WITH states AS (
    SELECT application_id, NULL::BIGINT AS change_id, lower(applying_status) AS state, $as_of AS changed_at
    FROM application
    UNION
    SELECT application_id, change_id, if(change_kind = 'delete', 'deleted', lower(applying_status)), changed_at
    FROM application_change
), marked AS (
    SELECT *, row_number() OVER in_order AS place,
           place = 1 OR state IS DISTINCT FROM lag(state) OVER in_order AS begins
    FROM states
    WINDOW in_order AS (PARTITION BY application_id ORDER BY change_id NULLS FIRST)
), periods AS (
    SELECT application_id, period_number, state, arg_min(changed_at, place) AS valid_from, count(*) AS versions
    FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY application_id ORDER BY place) AS period_number
          FROM marked)
    GROUP BY ALL
)
SELECT application_id, period_number, state, valid_from,
       lead(valid_from) OVER (PARTITION BY application_id ORDER BY period_number) AS valid_to, versions
FROM periods
