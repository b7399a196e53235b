"""Test that batch jobs are idempotent, resumable and independent of input order."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from intakeboard import Admissions, Settings
from intakeboard.jobs import changes, daily, outbox, quality, summaries
from intakeboard.sources.schemas import SchemaError
from intakeboard.sources.tables import DailyTable, StoredTable
from tests.comparing import SQL, assert_matches_sql, assert_same_rows
from tests.failures import Stopped, stopping_before_write
from tests.samples import make_students, write_edge_case_tables, write_tables


def test_rerun_overwrites_only_its_own_date_partition(spark, messy, empty, tmp_path):
    yesterday = daily.daily_admissions_report(
        spark, messy, str(tmp_path), as_of=datetime(2024, 1, 30, 6)
    ).collect()
    daily.daily_admissions_report(spark, messy, str(tmp_path))
    today = daily.daily_admissions_report(spark, empty, str(tmp_path)).collect()
    assert [message.section for message in sorted(today)] == ["placeholder"] * 7 + [
        "notice"
    ]
    stored_df = DailyTable(spark, f"{tmp_path}/{daily.MESSAGES}").read()
    assert_same_rows(stored_df.drop("subject").collect(), yesterday + today)


def test_schema_errors_fail_report_before_any_write(spark, tmp_path):
    source = write_edge_case_tables(tmp_path / "source", seed=2)
    users = pq.read_table(f"{source}/app_user.parquet").drop_columns("email")
    pq.write_table(
        users.set_column(0, "user_id", users["user_id"].cast("string")),
        f"{source}/app_user.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="app_user.user_id is string, not bigint; app_user.email is missing",
    ):
        daily.daily_admissions_report(spark, source, str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()


def test_backfill_resumes_with_missing_dates(spark, messy, tmp_path):
    data = Admissions(spark, messy)
    days = [date(2024, 1, day) for day in (29, 30, 31)]
    with stopping_before_write("report_date=2024-01-30"), pytest.raises(Stopped):
        daily.catch_up_scorecards(data, str(tmp_path), days[0], days[-1])
    assert daily.catch_up_scorecards(data, str(tmp_path), days[0], days[-1]) == days[1:]
    assert daily.catch_up_scorecards(data, str(tmp_path), days[0], days[-1]) == []
    today_df = DailyTable(spark, f"{tmp_path}/{daily.SCORECARDS}").read(days[-1])
    assert_matches_sql(today_df.drop("report_date"), messy, SQL["cohort_scorecard"])


def test_change_merge_handles_out_of_order_and_duplicate_batches(
    spark, messy, tmp_path
):
    data = Admissions(spark, messy)
    for batch in (2, 0, 2, 1):
        replica = changes.ApplicationReplica(data.applications, str(tmp_path))
        replica.merge(data.changes.filter(col("change_id") % 3 == batch))
    assert_matches_sql(replica.read(), messy, SQL["application_change_merge"])


def test_interrupted_refresh_recovers_and_is_idempotent(spark, messy, tmp_path):
    with stopping_before_write("current_scorecard", skip=1), pytest.raises(Stopped):
        changes.next_day_scorecard_refresh(spark, messy, str(tmp_path))
    unchanged_df = StoredTable(
        spark, f"{tmp_path}/current_scorecard", ["product_id"]
    ).read()
    assert_matches_sql(unchanged_df.drop("report_date"), messy, SQL["cohort_scorecard"])
    for _ in range(2):
        refreshed_df = changes.next_day_scorecard_refresh(spark, messy, str(tmp_path))
        assert_matches_sql(refreshed_df, messy, SQL["next_day_scorecard_refresh"])


def test_outbox_resumes_from_stored_report_when_source_changes(
    spark, messy, empty, tmp_path
):
    messages_df = daily.daily_admissions_report(spark, messy, str(tmp_path))
    outbox.append_to_outbox(spark, str(tmp_path), date(2024, 1, 31), up_to_position=2)
    outbox_df = outbox.report_to_outbox(spark, empty, str(tmp_path)).select(
        "position", "attempt", "message_text"
    )
    expected = [
        (row.position, 1 if row.position <= 2 else 2, row.message_text)
        for row in messages_df.collect()
    ]
    assert_same_rows(outbox_df.collect(), expected)


def test_quarantine_rerun_overwrites_both_tables(spark, messy, tmp_path):
    for _ in range(2):
        quality.step_submission_quarantine(spark, messy, str(tmp_path))
    clean_df, quarantined_df = (
        StoredTable(spark, f"{tmp_path}/{name}_submissions").read()
        for name in ("clean", "quarantined")
    )
    assert (
        clean_df.filter("verdict != 'clean'").isEmpty()
        and quarantined_df.filter("verdict = 'clean'").isEmpty()
    )
    assert_matches_sql(
        clean_df.union(quarantined_df), messy, SQL["step_submission_quarantine"]
    )


def test_outbox_stores_each_message_once_when_report_is_renumbered_between_appends(
    spark, tmp_path
):
    def run_report(*product_names):
        source = write_tables(
            tmp_path / f"source{len(product_names)}",
            app_user=make_students(1),
            product=[
                (key, name, "2024-01-01", "2024-02-10", "2024-03-01")
                for key, name in enumerate(product_names)
            ],
            application=[
                (key, 1, key, name, "gov_funding", None, "2024-01-05")
                for key, name in enumerate(product_names)
            ],
        )
        return [
            row.message_text
            for row in daily.daily_admissions_report(
                spark, source, str(tmp_path)
            ).collect()
        ]

    run_report("AI 서울 1기", "AI 온라인 1기")
    outbox.append_to_outbox(spark, str(tmp_path), date(2024, 1, 31), up_to_position=4)
    expected_texts = run_report("AI 서울 1기", "AI 온라인 1기", "AI 부산 1기")
    outbox.append_to_outbox(spark, str(tmp_path), date(2024, 1, 31))
    outbox_rows = sorted(outbox.read_outbox(spark, str(tmp_path)).collect())
    assert sorted(row.message_text for row in outbox_rows) == sorted(expected_texts)
    assert [(row.position, row.attempt) for row in outbox_rows] == [
        (position, 1 + (position > 4)) for position in range(1, 11)
    ]


def test_nightly_report_preserves_daily_output_and_parquet_readers_see_no_duplicates(
    spark, messy, tmp_path
):
    daily.daily_admissions_report(spark, messy, str(tmp_path))
    daily_message_count = daily.daily_admissions_report(
        spark, messy, str(tmp_path)
    ).count()
    assert (
        daily.report_with_header(spark, messy, str(tmp_path)).count()
        != daily_message_count + 1
    )
    assert (
        spark.read.parquet(f"{tmp_path}/{daily.MESSAGES}").count()
        == daily_message_count
    )
    history_df = spark.read.parquet(f"{tmp_path}/{daily.SCORECARDS}")
    assert_matches_sql(history_df.drop("report_date"), messy, SQL["cohort_scorecard"])


def test_refresh_excludes_changes_after_cutoff(spark, messy, tmp_path):
    changes.application_change_merge(spark, messy, str(tmp_path))
    refreshed_df = changes.next_day_scorecard_refresh(spark, messy, str(tmp_path))
    assert_matches_sql(refreshed_df, messy, SQL["next_day_scorecard_refresh"])
    with pytest.raises(ValueError, match="have been merged"):
        changes.next_day_scorecard_refresh(
            spark, messy, str(tmp_path), Settings(as_of=datetime(2024, 1, 30, 6))
        )


def test_late_arriving_form_is_merged_into_stored_daily_reach(spark, tmp_path):
    def run_reach_job(*user_ids):
        source = write_tables(
            tmp_path / f"source{len(user_ids)}",
            app_user=make_students(*user_ids),
            application=[(key, key, *[None] * 5) for key in user_ids],
            application_form_submission=[
                (key, key, "essay", "2024-01-05") for key in user_ids
            ],
        )
        return {
            row[2:]
            for row in summaries.approx_monthly_reach(
                spark, source, str(tmp_path)
            ).collect()
        }

    assert run_reach_job(*range(49)) == {(1, 49)}
    assert run_reach_job(48, 49) == {(1, 50)}
