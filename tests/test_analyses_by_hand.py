"""Tests for the analyses on synthetic datasets small enough to verify by hand."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from intakeboard import STANDARD_FAMILIES, Settings
from intakeboard.jobs import daily
from intakeboard.plans import (
    audiences,
    cancellations,
    catalogue,
    forms,
    people,
    report,
    seats,
    steps,
    trends,
)
from intakeboard.sources.tables import DailyTable
from tests.comparing import SQL, assert_same_rows, connect_duckdb
from tests.samples import make_students, write_tables

START = datetime(2024, 1, 1, 12)
TICK = timedelta(microseconds=1)


def at(hours=0, days=0):
    return START + timedelta(days, hours=hours)


def cohort(product_id, name="AI 1기", closes="2024-02-10"):
    return product_id, name, "2023-12-20", closes, "2024-03-01"


def applied(application_id, status="applying", user=None, product=1, created=START):
    return (
        application_id,
        user or application_id,
        product,
        "AI 1기",
        "gov_funding",
        status,
        created,
    )


@pytest.fixture
def school(tmp_path):
    """Return a source table writer. Defaults to 100 students and one cohort with steps 1-3 ordered 10, 20, 30."""

    def write_source(applications, submissions=(), form_rows=(), **tables):
        defaults = {
            "product": [cohort(1)],
            "app_user": make_students(*range(1, 101)),
            "application_step": [(step, 1, 10 * step) for step in (1, 2, 3)],
            "application": applications,
            "application_step_submission": submissions,
            "application_form_submission": [
                (form_id, *form) for form_id, form in enumerate(form_rows)
            ],
        }
        return write_tables(tmp_path / "source", **defaults | tables)

    return write_source


def test_ordered_step_funnel(spark, school):
    events_by_application = {
        1: [(1, at(0)), (2, at(0)), (3, at(336))],
        2: [(1, at(1)), (2, at(2)), (3, at(336) + TICK)],
        3: [(1, at(0) - TICK), (2, at(2))],
        4: [(1, at(1)), (3, at(2))],
        5: [(3, at(1)), (2, at(2)), (1, at(3)), (3, at(4)), (2, at(5)), (3, at(6))],
        6: [(2, at(1)), (1, at(2)), (2, None)],
    }
    submissions = [
        (app_id, *event)
        for app_id, events in events_by_application.items()
        for event in events
    ]
    source = school(
        [*map(applied, events_by_application), applied(7, created=None)], submissions
    )
    expected = [(1, 1, 10, 6, 5), (1, 2, 20, 6, 3), (1, 3, 30, 6, 2)]
    assert_same_rows(steps.ordered_step_funnel(spark, source).collect(), expected)


def test_step_wait_times(spark, school):
    submissions = [
        (1, 1, at(0)),
        (1, 3, at(5)),
        (2, 1, at(2)),
        (2, 1, at(9)),
        (2, 2, at(1)),
        (3, 1, at(10)),
    ]
    source = school(
        [applied(1), applied(2), applied(3), applied(4, created=None)],
        [*submissions, (4, 1, at(1))],
    )
    expected = [(1, 10, 3, 4.0, 2.0, 8.4), (1, 30, 1, 5.0, 5.0, 5.0)]
    assert_same_rows(steps.step_wait_times(spark, source).collect(), expected)


def test_completion_survival(spark, school):
    completion_times = {1: at(days=-1), 2: at(12), 3: at(days=5)}
    source = school(
        [
            *(applied(app_id, "submitted") for app_id in completion_times),
            applied(4),
            applied(5, created=at(days=29)),
        ],
        [
            *(
                (app_id, 3, completed_at)
                for app_id, completed_at in completion_times.items()
            ),
            (4, 3, at(1)),
        ],
    )
    expected = [("ai", 0, 5, 1, 0.8), ("ai", 1, 4, 1, 0.6), ("ai", 5, 2, 1, 0.3)]
    assert_same_rows(steps.completion_survival(spark, source).collect(), expected)


def test_cohort_lineage(spark, school):
    names = {
        1: "AI 1기",
        2: "ai 2기",
        3: "AI 2기",
        4: "AI 03기",
        5: "AI 4기",
        6: "AI 0기",
        7: "Web3 2기",
    }
    source = school(
        [applied(1), applied(2), applied(3, product=2)],
        product=[cohort(*row) for row in names.items()],
    )
    linked_rows = [
        (1, None, 1, 0, 2, 2),
        (2, 1, 1, 1, 1, 3),
        (3, 1, 1, 1, 0, 2),
        (4, 2, 1, 2, 0, 3),
    ]
    standalone_rows = [
        (product_id, None, product_id, 0, 0, 0) for product_id in (5, 6, 7)
    ]
    assert_same_rows(
        catalogue.cohort_lineage(spark, source).collect(), linked_rows + standalone_rows
    )


def test_daily_start_spikes(spark, school):
    daily_counts = {
        1: [1, 0, 0, 0, 0, 0, 12, 10, 9],
        2: [4, 4, 4, 4, 0, 0, 0, 12],
        3: [4, 4, 4, 4, 0, 0, 0, 13],
    }
    starts = [
        (product_id, day)
        for product_id, counts in daily_counts.items()
        for day, n in enumerate(counts)
        for _ in range(n)
    ]
    rows = [
        applied(app_id, user=1 + app_id % 2, product=product_id, created=at(days=day))
        for app_id, (product_id, day) in enumerate(starts)
    ]
    expected = [(1, date(2024, 1, 9), 10, 0, 2), (3, date(2024, 1, 9), 13, 4, 2)]
    assert_same_rows(trends.daily_start_spikes(spark, school(rows)).collect(), expected)


def test_applicant_reconciliation(spark, school):
    other_users = [
        (3, None, "ADMIN", None),
        (4, None, None, "a@Staff.example"),
        (5, None, "student", None),
    ]
    user_statuses = [
        (1, "cancelled"),
        (1, "applying"),
        (2, None),
        (3, None),
        (4, None),
        (5, None),
        (6, None),
    ]
    rows = [
        applied(app_id, status, user_id)
        for app_id, (user_id, status) in enumerate(user_statuses)
    ]
    source = school(rows, app_user=[*make_students(1, 2), *other_users])
    assert_same_rows(
        people.applicant_reconciliation(spark, source).collect(),
        [(1, 7, 1, 2, 1, 1, 2, 1)],
    )


def test_late_arrivals_detects_consecutive_late_rows_and_ignores_future_dated_row(
    spark, school
):
    day_offsets = [*[0] * 20, 400, *[0] * 19, *[-5] * 10, *[1] * 50]
    source = school(
        [applied(7 * i, created=at(days=day)) for i, day in enumerate(day_offsets)]
    )
    expected = [("application", 0, 90, 0.9), ("application", 5, 10, 1.0)]
    assert_same_rows(trends.late_arrivals(spark, source).collect(), expected)


def test_target_attainment_counts_closed_cohort_without_applicants(spark, school):
    source = school(
        [applied(1, "submitted"), applied(2, "submitted")],
        [(1, 3, at(1)), (2, 3, at(1))],
        product=[
            cohort(1, closes="2024-01-30"),
            cohort(2, "AI 2기", "2024-01-30"),
            cohort(3, "AI 3기", "2024-01-31"),
        ],
        course_family=[STANDARD_FAMILIES[0]._replace(capacity=2, target_count=3)],
    )
    assert_same_rows(
        trends.target_attainment(spark, source).collect(), [("ai", 2, 1, 0, 0.5, 1.5)]
    )


@pytest.mark.parametrize(
    ("rule", "stalled"), [("reported", {1, 2, 3}), ("documented", {1, 4})]
)
def test_stalled_users_respects_stall_rule(spark, school, rule, stalled):
    source = school(
        [applied(1), applied(2, "cancelled"), applied(3, "submitted"), applied(4)],
        [*((app_id, 1, at(1)) for app_id in range(1, 5)), (3, 3, at(2))],
        [
            *((app_id, "essay", "2024-01-23") for app_id in (1, 2, 3)),
            (4, "essay", "2024-01-24"),
        ],
    )
    settings = Settings(stall_rule=rule)
    assert {
        row.user_id for row in report.stalled_users(spark, source, settings).collect()
    } == stalled
    assert report.stalled_counts(spark, source, settings).first().stalled == len(
        stalled
    )


def test_form_paths_and_completion_probabilities(spark, school):
    paths = {1: ["a", "a", "b"], 2: ["a > b"], 3: ["a"], 4: [""]}
    form_rows = [
        (app_id, title, at(hour))
        for app_id, titles in paths.items()
        for hour, title in enumerate(titles)
    ]
    source = school(
        [applied(1, "submitted"), *map(applied, (2, 3, 4))], form_rows=form_rows
    )
    assert_same_rows(
        forms.form_paths(spark, source, top=2).collect(),
        [("ai", 1, "a > b", 2, 1), ("ai", 2, "", 1, 0)],
    )
    expected_probabilities = [
        (1, "a", 3, 0.5),
        (1, "b", 1, 1.0),
        (1, "a > b", 1, 0.0),
        (1, "", 1, 0.0),
    ]
    assert_same_rows(
        forms.form_completion_chance(spark, source).collect(), expected_probabilities
    )


def test_cohort_audience_groups(spark, school):
    products_by_user = {1: [1, 2], 2: [1, 2, 3], 3: [2, 3, 4, 4]}
    pairs = [
        (user, product)
        for user, products in products_by_user.items()
        for product in products
    ]
    rows = [
        applied(app_id, user=user, product=product)
        for app_id, (user, product) in enumerate(pairs)
    ]
    source = school(rows, product=list(map(cohort, range(1, 6))))
    expected = [
        (1, 1, 3, 3, 1),
        (2, 1, 3, 3, 2),
        (3, 1, 3, 3, 1),
        (4, 4, 1, 1, 0),
        (5, 5, 1, 0, 0),
    ]
    assert_same_rows(
        audiences.cohort_audience_groups(spark, source).collect(), expected
    )


def test_cancellation_points(spark, school):
    status_changes = [
        (1, "submitted", at(1)),
        (1, "Cancelled", at(2)),
        (1, "cancelled", at(3)),
        (1, "applying", at(0)),
        (1, "cancelled", at(5)),
        (2, "cancelled", at(-1)),
    ]
    source = school(
        [applied(1), applied(2)],
        [
            (1, 1, at(1)),
            (1, 1, at(2)),
            (1, 2, at(2)),
            (1, 3, at(5) + TICK),
            (1, 99, at(0)),
            (2, 1, None),
        ],
        application_status_log=[
            (log_id, *change) for log_id, change in enumerate(status_changes)
        ]
        * 2,
    )
    expected = [(1, 0, 1, 0, 0, None), (1, 2, 2, 1, 1, 3.5)]
    assert_same_rows(
        cancellations.cancellation_points(spark, source).collect(), expected
    )


def test_point_in_time_scorecard_includes_only_events_before_cutoff(
    spark, school, tmp_path
):
    cutoff = datetime(2024, 1, 10, 1)
    source = school(
        [applied(1, "cancelled"), applied(2, "submitted"), applied(3, created=cutoff)],
        [(1, 3, at(1)), (2, 3, at(1))],
        product=[cohort(1, closes="2024-01-15")],
        application_status_log=[
            (1, 1, "submitted", cutoff - TICK),
            (2, 1, "cancelled", cutoff),
        ],
    )
    for day in (10, 11, 10):
        daily.point_in_time_scorecard(
            spark, source, str(tmp_path), report_date=date(2024, 1, day)
        )
    stored_rows = DailyTable(spark, f"{tmp_path}/{daily.SNAPSHOTS}").read().collect()
    metrics = [
        (row.report_date.day, row.started, row.completed, row.cancelled)
        for row in stored_rows
    ]
    assert sorted(metrics) == [(10, 2, 1, 0), (11, 3, 0, 1)]
    assert not (tmp_path / daily.SCORECARDS).exists()


def reference_seat_allocation(source):
    sql = f"""
        SELECT completed_at, user_id, product_id, capacity
        FROM ({SQL["completion_queue"]}) JOIN ({SQL["product_families"]}) USING (product_id)
        SEMI JOIN ({SQL["open_cohorts"]}) USING (product_id) WHERE band IS NOT NULL
    """
    candidates = sorted(connect_duckdb(source).sql(sql).fetchall())
    product_by_user = {}
    positions = Counter()
    for _, user_id, product_id, capacity in candidates:
        if list(product_by_user.values()).count(product_id) < capacity:
            product_by_user.setdefault(user_id, product_id)
    for completed_at, user_id, product_id, _ in candidates:
        outcome = {product_id: "seated", None: "waiting"}.get(
            product_by_user.get(user_id), "seated_elsewhere"
        )
        positions[product_id, outcome] += outcome != "seated_elsewhere"
        yield product_id, user_id, completed_at, outcome, positions[
            product_id, outcome
        ] or None


def test_seat_allocation_matches_sequential_reference(spark, on_every_school):
    @on_every_school
    def check(source):
        assert_same_rows(
            seats.seat_allocation(spark, source).collect(),
            reference_seat_allocation(source),
        )


def test_seat_allocation_with_contention_across_cohorts(spark, school):
    rng = random.Random(1)
    rows = [
        applied(app_id, "submitted", rng.randint(1, 40), rng.randint(1, 9))
        for app_id in range(150)
    ]
    source = school(
        rows,
        [(row[0], row[2], at(rng.randrange(30))) for row in rows],
        product=[
            cohort(product_id, f"AI {product_id}기") for product_id in range(1, 10)
        ],
        application_step=[(product_id, product_id, 1) for product_id in range(1, 10)],
        course_family=[STANDARD_FAMILIES[0]._replace(capacity=3)],
    )
    result = seats.seat_allocation(spark, source).collect()
    assert Counter(row.outcome for row in result).keys() == {
        "seated",
        "seated_elsewhere",
        "waiting",
    }
    assert_same_rows(result, reference_seat_allocation(source))
