-- uses: cohort_scorecard
SELECT * FROM cohort_scorecard
