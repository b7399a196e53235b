"""Test the report against hand-calculated results for seventeen applications. All user data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from intakeboard import Bands, Settings
from intakeboard.plans import report
from tests.samples import make_students, write_tables

SETTINGS = Settings(as_of=datetime(2022, 3, 15, 1, 30))
PRODUCTS = [
    (1, "AI 부트캠프 9기", "2022-01-01", "2022-01-31", "2022-02-10"),
    (2, "AI 부트캠프 10기", "2022-03-01", "2022-03-20", "2022-04-01"),
    (3, "DevOps 부트캠프 1기", "2022-03-10", "2022-03-15", "2022-04-01"),
    (4, "백엔드 부트캠프 2기 copy", "2022-03-01", "2022-03-20", "2022-04-01"),
    (5, "그로스 마케팅 부트캠프 3기", "2022-03-01", "2022-03-20", "2022-04-01"),
    (6, "블록체인 부트캠프 4기", "2022-03-01", "2022-03-20", "2022-04-01"),
]
APPLICATIONS = [
    (101, 1, 2, "gov_funding", "submitted", "2022-03-02"),
    (102, 2, 2, "gov_funding", "cancelled", "2022-03-02"),
    (
        103,
        2,
        2,
        "gov_funding",
        "submitted",
        "2022-03-14 01:00:00",
    ),  # exactly at yesterday's cutoff
    (104, 3, 2, "self_pay", "applying", "2022-03-03"),
    (105, 4, 2, "gov_funding", "applying", "2022-03-04"),
    (106, 5, 2, "gov_funding", "submitted", "2022-03-15 00:59:59"),
    (
        107,
        6,
        2,
        "gov_funding",
        "applying",
        "2022-03-15 01:00:00",
    ),  # exactly at today's cutoff
    (108, 8, 2, "gov_funding", "submitted", "2022-03-02"),  # admin user
    (109, 10, 2, "gov_funding", "applying", "2022-03-02"),  # user with a null role
    (110, 7, 3, "gov_funding", "applying", "2022-03-11"),
    (111, 1, 4, "gov_funding", "applying", "2022-03-05"),
    (
        112,
        9,
        5,
        "gov_funding",
        "applying",
        "2022-03-05",
    ),  # only staff applied to this product
    (113, 1, 6, "self_pay", "applying", "2022-03-05"),
    (114, 3, 1, "gov_funding", "submitted", "2022-01-05"),
    (115, 4, 1, "gov_funding", "submitted", "2022-01-05"),
    (116, 5, 1, "gov_funding", "cancelled", "2022-01-05"),
    (117, 6, 1, "gov_funding", "applying", "2022-01-05"),
]
TABLES = {
    "product": PRODUCTS,
    "app_user": [
        *make_students(1, 2, 3, 4, 5, 6, 7),
        (8, "u8", "admin", "u8@mail.example"),
        (9, "u9", "student", "u9@staff.example"),
        (10, "u10", None, "u10@mail.example"),
    ],
    "application": [
        (*row[:3], PRODUCTS[row[2] - 1][1], *row[3:]) for row in APPLICATIONS
    ],
    "application_step": [
        (step_id, step_id // 10, step_id % 10)
        for step_id in (11, 12, 13, 21, 22, 23, 31, 32)
    ],
    "application_step_submission": [
        (101, 21, "2022-03-02 01:00:00"),
        (101, 22, "2022-03-03"),
        (101, 23, "2022-03-04"),
        (102, 21, "2022-03-02 01:00:00"),
        (103, 23, "2022-03-14 05:00:00"),
        (103, 23, "2022-03-14 06:00:00"),
        (104, 21, "2022-03-07"),
        (105, 21, "2022-03-08"),
        (106, 23, "2022-03-15 01:00:00"),  # exactly at today's cutoff
        (108, 23, "2022-03-04"),
        (114, 13, "2022-01-06"),
        (
            115,
            11,
            "2022-01-06",
        ),  # for the previous cohort, any submitted step counts as completion
    ],
    "application_form_submission": [
        (1, 101, "final", "2022-03-04"),
        (2, 102, "profile", "2022-03-02"),
        (3, 104, "essay", "2022-03-14"),
        (
            4,
            104,
            "profile",
            "2022-03-07 23:59:59",
        ),  # treated as latest because its ID is highest; eight days old
        (5, 105, "profile", "2022-03-08"),  # seven days old
    ],
}
# Expected value of each metric for products 2 and 3.
EXPECTED = {
    "product_id": (2, 3),
    "elapsed_days": (14, 5),
    "remaining_days": (-5, 0),
    "started": (6, 1),
    "started_yesterday": (4, 1),
    "completed": (2, 0),
    "completed_yesterday": (1, 0),
    "cancelled": (1, 0),
    "stalled": (3, 0),
    "conversion_pct": (33.3, 0.0),
    "fill_pct": (1.7, 0.0),
    "prev_status": ("found", "first"),
    "prev_started": (3, None),
    "prev_completed": (2, None),
    "prev_conversion_pct": (66.7, None),
    "target_light": ("red", "red"),
    "capacity_light": ("red", "red"),
    "conversion_light": ("green", "red"),
}


@pytest.fixture(scope="module")
def school(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("school"), **TABLES)


def collect_metrics(spark, source, settings=SETTINGS):
    rows = sorted(report.cohort_scorecard(spark, source, settings).collect())
    return {name: tuple(row[name] for row in rows) for name in EXPECTED}


def test_scorecard(spark, school):
    assert collect_metrics(spark, school) == EXPECTED


def test_scorecard_ignores_row_order_duplicate_submissions_and_staff(spark, tmp_path):
    tables = {name: rows[::-1] for name, rows in TABLES.items()}
    tables["application_step_submission"] *= 2
    tables["application"].append(
        (118, 9, 2, "AI 부트캠프 0기", "gov_funding", "cancelled", "2022-03-02")
    )
    assert collect_metrics(spark, write_tables(tmp_path, **tables)) == EXPECTED


def test_stall_rule_stride_and_bands_are_configurable(spark, school):
    settings = replace(
        SETTINGS,
        stall_rule="documented",
        use_stride=True,
        bands=Bands(conversion_green_above=40),
    )
    metrics = collect_metrics(spark, school, settings)
    assert metrics["stalled"] == (2, 0)
    assert metrics["prev_status"] == ("missing", "first")
    assert metrics["conversion_light"] == ("yellow", "red")


def test_staff_domain_and_blocked_words_are_configurable(spark, school):
    settings = replace(
        SETTINGS, staff_domain="other.example", blocked_words=("DEVOPS",)
    )
    assert collect_metrics(spark, school, settings)["product_id"] == (2, 4, 5)


def test_report_messages(spark, school):
    messages = sorted(report.report_header(spark, school, SETTINGS).collect())
    pending_families = [
        "프로덕트 매니지먼트",
        "그로스 마케팅",
        "프론트엔드",
        "백엔드",
        "블록체인",
    ]
    assert [message.position for message in messages] == list(range(1, 10))
    assert [message.message_text for message in messages] == [
        "*지원상황*\n>쿼리 기준시간 : 10시\n>Stalled: no progress for a week\n\n",
        "\n*AI 부트캠프 10기* ( D+14 / D-5 )\n>지원: 6(:small_red_triangle:2) / 완료: 2(:small_red_triangle:1)"
        "\n>취소: 1 / 이탈: 3\n>목표: 396 :red_circle:\n>정원: 120 :red_circle:"
        "\n>최종 전환: 33.3% :large_green_circle:\n>\n>이전: 3 / 2 / 66.7%\n",
        "\n*DevOps 부트캠프 1기* ( D+5 / D-0 )\n>지원: 1(:small_red_triangle:0) / 완료: 0(:small_red_triangle:0)"
        "\n>취소: 0 / 이탈: 0\n>목표: 165 :red_circle:\n>정원: 50 :red_circle:"
        "\n>최종 전환: 0% :red_circle:\n>\n> 첫 기수 입니다.",
        *(
            f"\n*{family} 부트캠프*\n>:hammer_and_wrench:모집 준비중:hammer_and_wrench:"
            for family in pending_families
        ),
        "Targets are now 3.3 times capacity.",
    ]


def test_cohort_without_steps_has_zero_completed_and_stalled(spark, tmp_path):
    metrics = collect_metrics(
        spark, write_tables(tmp_path, **{**TABLES, "application_step": []})
    )
    assert (metrics["started"], metrics["completed"], metrics["stalled"]) == (
        (6, 1),
        (0, 0),
        (0, 0),
    )
