"""Boundary tests for the column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql.functions import struct

from intakeboard import Bands, Settings
from intakeboard.functions import grading, names, rules, times
from intakeboard.functions.families import (
    MAX_FAMILIES,
    STANDARD_FAMILIES,
    CourseFamilies,
)
from intakeboard.settings import DEFAULT_SETTINGS
from intakeboard.sources.schemas import SCHEMAS, create_family_table


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression over rows with the given schema."""

    def collect_values(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return collect_values


def test_percent_rounds_exact_ratio_half_to_even(evaluate):
    pairs = [
        (numerator, denominator)
        for denominator in (*range(1, 60), 80, 400, 2000)
        for numerator in range(denominator + 3)
    ]
    expected = [
        round(Fraction(1000 * numerator, denominator)) / 10
        for numerator, denominator in pairs
    ]
    assert evaluate(grading.percent("a", "b"), "a long, b long", [*pairs, (0, 0)]) == [
        *expected,
        None,
    ]


def test_rag_statuses_at_thresholds(evaluate):
    expected = ["red", "yellow", "yellow", "green", None]
    target_rows = [(157, 396), (158, 396), (395, 396), (396, 396), (5, None)]
    assert (
        evaluate(
            grading.target_light(Bands()),
            "completed long, target_count int",
            target_rows,
        )
        == expected
    )
    assert (
        evaluate(
            grading.capacity_light(Bands()),
            "fill_pct double",
            [49.9, 50.0, 99.9, 100.0, None],
        )
        == expected
    )
    assert (
        evaluate(
            grading.conversion_light(Bands()),
            "conversion_pct double",
            [4.9, 5.0, 15.0, 15.1, None],
        )
        == expected
    )


def test_derives_previous_intake_name(evaluate):
    cases = {
        "AI 10기": "AI 9기",
        "AI 09기": "AI 8기",
        "AI 0기": "AI -1기",
        "$AI\\\n7\n": "$AI\\\n6\n",
        f"AI {'9' * 18}": f"AI {'9' * 17}8",
        f"AI {'1' * 19}": None,
        "Web3 10기": None,
        "AI ２기": None,
        "AI": None,
        None: None,
    }
    previous_name = names.replace_intake_number(
        "name", names.parse_intake_number("name") - 1
    )
    assert evaluate(previous_name, "name string", cases) == list(cases.values())


def test_normalize_email(evaluate):
    cases = {
        " A.b+x+y@Mail.example ": "a.b@mail.example",
        "a@b+c.example": "a@b+c.example",
        "\ta@mail.example": "\ta@mail.example",
        **dict.fromkeys(
            ["+a@mail.example", "@mail.example", "a@", "a@@b", "a@b@c", "a", "", None]
        ),
    }
    assert evaluate(names.normalize_email("email"), "email string", cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("as_of", "is_open"),
    [
        ("2022-03-10 00:00:00", False),
        ("2022-03-10 00:00:01", True),
        ("2022-03-15 14:59:59", True),
        ("2022-03-15 15:00:00", False),
    ],
)
def test_recruiting_window_opens_after_utc_midnight_and_closes_at_local_midnight(
    evaluate, as_of, is_open
):
    product = (
        1,
        "AI 1기",
        datetime(2022, 3, 10, 9),
        datetime(2022, 3, 15, 3),
        datetime(2022, 4, 1),
    )
    is_recruiting = rules.is_recruiting(
        times.timestamp_ntz_lit(datetime.fromisoformat(as_of)), DEFAULT_SETTINGS
    )
    assert evaluate(is_recruiting, SCHEMAS["product"], [product]) == [is_open]


def test_row_at_cutoff_gets_next_report_date(evaluate):
    timestamps = [
        DEFAULT_SETTINGS.cutoff() - timedelta(microseconds=1),
        DEFAULT_SETTINGS.cutoff(),
    ]
    dates = evaluate(
        times.report_date("at", DEFAULT_SETTINGS), "at timestamp_ntz", timestamps
    )
    assert dates == [date(2024, 1, 31), date(2024, 2, 1)]


def test_time_arithmetic_ignores_session_timezone_dst(evaluate):
    dst_gap_row = (datetime(2023, 3, 12, 1, 30), datetime(2023, 3, 12, 2, 30))
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(
        times.elapsed_time("a", "b", times.HOUR), schema, [dst_gap_row]
    ) == [1.0]
    assert evaluate(
        times.epoch_minutes("b") - times.epoch_minutes("a"), schema, [dst_gap_row]
    ) == [60]


def test_plan_uses_first_matching_family_and_stall_offset_uses_any_match(evaluate):
    families = CourseFamilies(reversed(STANDARD_FAMILIES))
    target_count = families.first_match("name", "target_count")["target_count"]
    match = struct(
        families.all_codes("name"), target_count, families.stall_offset("name")
    )
    actual = evaluate(
        match, "name string", ["블록체인 프로덕트 2기", "ai 2기", "데브옵스 2기", None]
    )
    assert list(map(tuple, actual)) == [
        (["product", "blockchain"], 165, 1),
        *[([], None, 0)] * 3,
    ]


def test_empty_family_list_matches_nothing(evaluate):
    families = CourseFamilies([])
    match = struct(
        families.all_codes("name"), families.code("name"), families.stall_offset("name")
    )
    assert tuple(evaluate(match, "name string", ["AI 2기"])[0]) == ([], None, 0)


def test_rejects_oversized_family_table(spark):
    with pytest.raises(ValueError, match="settings table"):
        CourseFamilies.from_table(
            create_family_table(spark, STANDARD_FAMILIES[:1] * (MAX_FAMILIES + 1))
        )


def test_settings_convert_timezone_aware_as_of_to_utc():
    settings = Settings(
        as_of=datetime(2024, 2, 1, 0, 30, tzinfo=timezone(timedelta(hours=9)))
    )
    assert (settings.today, settings.local_hour) == (date(2024, 1, 31), 0)
    assert settings.cutoff(days_back=1) == datetime(2024, 1, 30, 1)
    assert (settings.month_start(-2), settings.month_start(12)) == (
        date(2023, 11, 1),
        date(2025, 1, 1),
    )
