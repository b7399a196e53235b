-- uses: cohort_scorecard
WITH shown AS (
    SELECT product_id, abs(remaining_days) AS days_left,
           coalesce(COLUMNS('^(cohort_name|prev_status|elapsed|started|completed|cancelled|stalled)')::VARCHAR, '-'),
           coalesce(COLUMNS('^(target_count|capacity|prev_started|prev_completed)$')::VARCHAR, '-'),
           coalesce(regexp_replace(printf('%.1f', COLUMNS('conversion_pct$')), '\.0$', ''), '-'),
           CASE COLUMNS('_light$') WHEN 'red' THEN ':red_circle:'
                                   WHEN 'yellow' THEN ':large_yellow_circle:'
                                   WHEN 'green' THEN ':large_green_circle:'
                                   ELSE '-' END
    FROM cohort_scorecard
)
SELECT product_id, cohort_name,
       concat_ws(
           chr(10),
           '',
           format('*{}* ( D+{} / D-{} )', cohort_name, elapsed_days, days_left),
           format('>지원: {}(:small_red_triangle:{}) / 완료: {}(:small_red_triangle:{})',
                  started, started_delta, completed, completed_delta),
           format('>취소: {} / 이탈: {}', cancelled, stalled),
           format('>목표: {} {}', target_count, target_light),
           format('>정원: {} {}', capacity, capacity_light),
           format('>최종 전환: {}% {}', conversion_pct, conversion_light),
           '>',
           CASE WHEN prev_status = 'first' THEN '> 첫 기수 입니다.'
                ELSE format('>이전: {} / {} / {}%', prev_started, prev_completed, prev_conversion_pct) || chr(10) END
       ) AS message_text
FROM shown
