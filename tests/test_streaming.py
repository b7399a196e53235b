"""Test that streaming jobs match a batch computation despite out-of-order input, duplicates and failures."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit

from intakeboard import Admissions, Settings
from intakeboard.jobs.changes import application_change_merge
from intakeboard.operators.applicants import counted_applications
from intakeboard.operators.progress import completed_applications
from intakeboard.plans.catalogue import family_plan_match
from intakeboard.plans.steps import completion_queue
from intakeboard.sources.tables import StoredTable
from intakeboard.streaming import activity, alerts, counts, feeds
from tests.comparing import assert_same_rows
from tests.failures import stopping_before_write
from tests.samples import make_students, write_table, write_tables

APPLICATIONS = "application"
SUBMISSIONS = "application_step_submission"
FORMS = "application_form_submission"
DAY = timedelta(days=1)


@pytest.fixture
def data(spark, messy):
    return Admissions(spark, messy)


@pytest.fixture
def streamed(data, tmp_path):
    """Run a job over three shuffled batches. The second run fails after saving state but before writing its result.

    Unless `deliver_once` is set, the first batch is duplicated and the third also redelivers the first two.
    """

    def run(job, *tables, deliver_once=False, crash_at="result"):
        rows = {table: data.table(table).collect() for table in tables}
        for table_rows in rows.values():
            random.Random(5).shuffle(table_rows)
        for batch_id in range(3):
            for table in tables:
                new_rows = rows[table][batch_id::3]
                batch_rows = (
                    new_rows
                    if deliver_once
                    else [new_rows * 2, new_rows, rows[table]][batch_id]
                )
                write_table(
                    tmp_path / "feeds" / table / f"{batch_id}.parquet",
                    table,
                    batch_rows,
                )
            if batch_id == 1:
                with stopping_before_write(crash_at), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    job(data, f"{tmp_path}/feeds", str(tmp_path))
            else:
                result_df = job(data, f"{tmp_path}/feeds", str(tmp_path))
        return result_df.collect()

    return run


@pytest.fixture
def feed_rows_read(spark, monkeypatch):
    """Yield an accumulator of rows read from the feeds, with auto-broadcast disabled to simulate large batches."""
    rows_read = spark.sparkContext.accumulator(0)
    read_feed = feeds.read_feed

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_feed_with_count(*args):
        feed_df = read_feed(*args)
        return feed_df.mapInArrow(count_rows, feed_df.schema)

    for module in (feeds, activity):
        monkeypatch.setattr(module, "read_feed", read_feed_with_count)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield rows_read
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def lower_or_none(text):
    return text and text.lower()


def test_daily_starts_cleans_up_interim_results(spark, data, streamed):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("interim-*"))
    valid_rows = [
        row
        for row in counted_applications(data).collect()
        if row.product_id and row.created_at
    ]
    days = group_by_key(
        valid_rows,
        lambda row: (
            row.product_id,
            (row.created_at - timedelta(hours=1)).date() + DAY,
        ),
    )
    funded = {
        key: [lower_or_none(row.payment_type) for row in rows].count("gov_funding")
        for key, rows in days.items()
    }
    expected = [
        (*key, len(rows), funded[key], max(row.created_at for row in rows))
        for key, rows in days.items()
    ]
    assert_same_rows(streamed(counts.keep_daily_starts, APPLICATIONS), expected)
    assert set(checkpoint_dir.glob("interim-*")) == dirs_before


def test_cohort_funnel(data, streamed):
    completed_ids = {
        row.application_id for row in completed_applications(data).collect()
    }
    expected = []
    for product_id, rows in group_by_key(
        counted_applications(data).collect(), lambda row: row.product_id
    ).items():
        completed = len(
            {row.user_id for row in rows if row.application_id in completed_ids}
        )
        cancelled = len(
            {
                row.user_id
                for row in rows
                if lower_or_none(row.applying_status) == "cancelled"
            }
        )
        if product_id is not None:
            conversion = round(Fraction(1000 * completed, len(rows))) / 10
            expected.append((product_id, len(rows), completed, cancelled, conversion))
    assert_same_rows(
        streamed(counts.keep_cohort_funnel, APPLICATIONS, SUBMISSIONS), expected
    )


def test_status_counts(spark, messy, streamed):
    current = (
        application_change_merge(spark, messy)
        .fillna({"applying_status": "unknown"})
        .collect()
    )
    groups = group_by_key(
        current, lambda row: (row.product_id, row.applying_status.lower())
    )
    expected = [
        (*key, len(rows), sum(bool(row.last_change_id) for row in rows))
        for key, rows in groups.items()
    ]
    assert_same_rows(
        streamed(counts.keep_status_counts, "application_change"),
        [row for row in expected if row[0]],
    )


def test_rag_status_changes(spark, messy, streamed):
    times = {
        (row.product_id, row.queue_position): row.completed_at
        for row in completion_queue(spark, messy).collect()
    }
    expected = [
        (plan.product_id, milestone, threshold, times[plan.product_id, threshold])
        for plan in family_plan_match(spark, messy).dropna().collect()
        for milestone, threshold in {
            "target_yellow": plan.red_below,
            "target_green": plan.target_count,
            "capacity_yellow": (plan.capacity + 1) // 2,
            "capacity_green": plan.capacity,
        }.items()
        if (plan.product_id, threshold) in times
    ]
    assert len({row[1] for row in expected}) == 4
    assert_same_rows(streamed(alerts.keep_light_changes, SUBMISSIONS), expected)


def test_stall_alerts(data, streamed):
    today = data.settings.today
    forms = group_by_key(data.forms.collect(), lambda form: form.application_id)
    expected = []
    for application in counted_applications(data).collect():
        dates = {
            form.submitted_at.date()
            for form in forms[application.application_id]
            if form.submitted_at
        }
        for last_active, resumed_on in pairwise(
            [*sorted(day for day in dates if day <= today), None]
        ):
            if (resumed_on or today) - last_active > 7 * DAY:
                expected.append(
                    (
                        application.application_id,
                        last_active,
                        last_active + 8 * DAY,
                        resumed_on,
                    )
                )
    assert_same_rows(streamed(alerts.keep_stall_alerts, FORMS), expected)


def test_stall_alert_opens_on_inactivity_closes_on_activity_and_is_retracted_by_late_form(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "source",
        app_user=make_students(1),
        application=[(1, 1, *[None] * 5)],
    )

    def run_alerts(as_of_day, *form_days):
        for day in form_days:
            write_table(
                tmp_path / FORMS / f"{day}.parquet",
                FORMS,
                [(day, 1, "essay", datetime(2024, 1, day))],
            )
        data = Admissions(spark, source, Settings(as_of=datetime(2024, 1, as_of_day)))
        return [
            row[1:]
            for row in alerts.keep_stall_alerts(
                data, str(tmp_path), str(tmp_path)
            ).collect()
        ]

    assert run_alerts(8, 1) == []
    assert run_alerts(9) == [(date(2024, 1, 1), date(2024, 1, 9), None)]
    assert run_alerts(12, 12) == [
        (date(2024, 1, 1), date(2024, 1, 9), date(2024, 1, 12))
    ]
    assert run_alerts(13, 6) == []


@pytest.mark.parametrize("crash_at", ["result", "unmatched"])
def test_first_step_waits(spark, data, streamed, tmp_path, crash_at):
    steps = group_by_key(
        data.submissions.dropna(subset="created_at").collect(),
        lambda step: step.application_id,
    )
    expected = []
    for row in counted_applications(data).dropna(subset="created_at").collect():
        times = [step.created_at for step in steps[row.application_id]]
        first_step_at = min(
            (time for time in times if row.created_at <= time <= row.created_at + DAY),
            default=None,
        )
        outcome = (
            "begun"
            if first_step_at
            else "remind" if row.created_at + DAY <= data.settings.as_of else "waiting"
        )
        expected.append((row.application_id, row.product_id, first_step_at, outcome))
    assert_same_rows(
        streamed(
            alerts.keep_first_step_waits, APPLICATIONS, SUBMISSIONS, crash_at=crash_at
        ),
        expected,
    )
    unmatched = StoredTable(
        spark,
        f"{tmp_path}/first_step_waits/unmatched",
        alerts.UNMATCHED_STEP_SCHEMA.fieldNames(),
    )
    assert {row.application_id for row in unmatched.read().collect()} == {7}


def test_first_step_waits_handles_nulls_and_duplicates_in_a_single_scan(
    spark, tmp_path, feed_rows_read
):
    data = Admissions(
        spark, write_tables(tmp_path / "source", app_user=make_students(1))
    )
    start = datetime(2024, 1, 7)
    app_1, app_2, null_id_app = (
        (app_id, 1, None, None, None, None, start) for app_id in (1, 2, None)
    )
    invalid = [
        null_id_app,
        (3, None, 5, None, None, None, start),
        (4, 1, 5, None, None, None, None),
    ]
    batches = [
        {
            APPLICATIONS: [app_1, app_1, *invalid],
            SUBMISSIONS: [(2, None, start + DAY), (None, 1, start), (1, 1, None)],
        },
        {APPLICATIONS: [app_1, app_2], SUBMISSIONS: []},
    ]
    for batch_id, batch in enumerate(batches):
        for table, rows in batch.items():
            write_table(tmp_path / table / f"{batch_id}.parquet", table, rows)
        waits_df = alerts.keep_first_step_waits(data, str(tmp_path), str(tmp_path))
    assert_same_rows(
        waits_df.collect(), [(1, None, None, "remind"), (2, None, start + DAY, "begun")]
    )
    assert feed_rows_read.value == sum(
        len(rows) for batch in batches for rows in batch.values()
    )


def test_unique_submissions_and_rejects(spark, data, streamed, tmp_path):
    rows = list(map(tuple, data.submissions.collect()))
    expected = {row for row in rows if None not in row}
    assert_same_rows(
        streamed(activity.keep_unique_submissions, SUBMISSIONS, deliver_once=True),
        expected,
    )
    rejects_df = StoredTable(spark, f"{tmp_path}/unique_submissions/rejects").read()
    assert Counter(map(tuple, rejects_df.collect())) == Counter(
        row for row in rows if None in row
    )

    write_table(tmp_path / "feeds" / SUBMISSIONS / "again.parquet", SUBMISSIONS, rows)
    assert_same_rows(
        activity.keep_unique_submissions(
            data, f"{tmp_path}/feeds", str(tmp_path)
        ).collect(),
        expected,
    )


def test_form_sessions(data, streamed):
    sessions = []
    sort_cols = ["application_id", "submitted_at"]
    for form in data.forms.dropna(subset=sort_cols).sort(sort_cols).collect():
        prev = sessions[-1][-1] if sessions else None
        if (
            prev
            and prev.application_id == form.application_id
            and form.submitted_at - prev.submitted_at <= DAY / 48
        ):
            sessions[-1].append(form)
        else:
            sessions.append([form])
    title_counts = [len({form.title for form in forms} - {None}) for forms in sessions]
    expected = [
        (
            forms[0].application_id,
            forms[0].submitted_at,
            forms[-1].submitted_at,
            len(forms),
            title_count,
        )
        for forms, title_count in zip(sessions, title_counts, strict=True)
    ]
    assert_same_rows(streamed(activity.keep_form_sessions, FORMS), expected)


def test_first_batch_of_dirty_forms_is_scanned_once_for_ids_and_once_for_sessions(
    data, tmp_path, feed_rows_read
):
    start = datetime(2024, 1, 7, 9)
    end = datetime(2024, 1, 7, 9, 30)
    invalid = [(None, 1, "cv", start), (3, None, "cv", start), (4, 1, "cv", None)]
    forms = [
        (1, 1, "essay", start),
        (1, 1, "essay", start),
        (2, 1, None, end),
        *invalid,
    ]
    write_table(tmp_path / FORMS / "0.parquet", FORMS, forms)
    assert activity.keep_form_sessions(
        data, str(tmp_path), str(tmp_path)
    ).collect() == [(1, start, end, 2, 1)]
    assert feed_rows_read.value == 2 * len(forms)


def test_deduplication_is_idempotent_on_batch_replay(spark, tmp_path):
    def deduplicate(batch_id, *ids):
        df = spark.range(1).select(
            explode(lit(list(ids)).cast("array<long>")).alias("id")
        )
        return sorted(
            row.id
            for row in feeds.deduplicate_across_batches(
                df, "id", str(tmp_path), batch_id
            ).collect()
        )

    assert deduplicate(0, 1, 1, None, -2) == deduplicate(0, 1, 1, None, -2) == [-2, 1]
    assert deduplicate(1) == []
    assert deduplicate(2, 1, 3, 3, None) == deduplicate(2, 1, 3, 3, None) == [3]
    StoredTable(spark, f"{tmp_path}/seen").compact()
    assert deduplicate(2, 1, 3, 3, None) == [3]


def test_late_form_merges_two_sessions_without_rewriting_others(spark, data, tmp_path):
    def run_sessions(*times):
        forms = [
            (int(f"{time:%d%H%M}"), 1, f"form {time.hour}", time) for time in times
        ]
        write_table(tmp_path / FORMS / f"{len(times)}.parquet", FORMS, forms)
        return activity.keep_form_sessions(data, str(tmp_path), str(tmp_path)).collect()

    times = [
        datetime(2024, 1, day, hour) for day in range(1, 21) for hour in (9, 10, 11)
    ]
    assert_same_rows(run_sessions(*times), [(1, time, time, 1, 1) for time in times])

    start = datetime(2024, 1, 7, 9)
    end = datetime(2024, 1, 7, 10)
    unchanged = [(1, time, time, 1, 1) for time in times if time not in (start, end)]
    assert_same_rows(
        run_sessions(datetime(2024, 1, 7, 9, 30)), [*unchanged, (1, start, end, 3, 2)]
    )
    latest_path = StoredTable(
        spark, f"{tmp_path}/form_sessions/result"
    ).current_paths()[-1]
    assert {row.session_start for row in spark.read.parquet(latest_path).collect()} == {
        start,
        end,
    }
