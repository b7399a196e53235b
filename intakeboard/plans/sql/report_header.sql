-- uses: report_feed
SELECT * REPLACE (position + 1 AS position) FROM report_feed
UNION ALL
SELECT $today, 1, 'header', '#admissions', 'report-bot',
       concat_ws(chr(10), '*지원상황*', format('>쿼리 기준시간 : {}시', hour($as_of + INTERVAL 9 HOUR)),
                 '>Stalled: no progress for a week', '', '')
