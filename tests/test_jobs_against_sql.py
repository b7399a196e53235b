"""Test that the output of each batch job matches its reference SQL."""

from __future__ import annotations

import json

import pytest

from intakeboard.jobs import changes, daily, outbox, quality, summaries
from tests.comparing import SQL, assert_matches_sql

JOBS = [
    daily.daily_scorecard,
    daily.daily_admissions_report,
    daily.report_with_header,
    daily.scorecard_history_upsert,
    daily.scorecard_documented_rules,
    daily.point_in_time_scorecard,
    changes.application_change_merge,
    changes.application_status_history,
    changes.next_day_scorecard_refresh,
    quality.source_validation,
    quality.step_submission_quarantine,
    summaries.application_progress,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, on_every_school, job):
    @on_every_school
    def check(source):
        assert_matches_sql(job(spark, source), source, SQL[job.__name__])


def test_outbox_stores_each_message_once(spark, on_every_school):
    @on_every_school
    def check(source):
        outbox_df = outbox.report_to_outbox(spark, source)
        sql = f"SELECT report_date, position, 1 AS attempt, message_text FROM ({SQL['report_feed']})"
        assert_matches_sql(outbox_df.drop("payload"), source, sql)
        for row in outbox_df.collect():
            expected_payload = {
                "channel": "#admissions",
                "username": "report-bot",
                "text": row.message_text,
            }
            assert json.loads(row.payload) == expected_payload
