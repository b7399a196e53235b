-- uses: report_feed
SELECT * FROM report_feed
