"""Small admissions tables for tests. All names, addresses and texts are synthetic."""

from __future__ import annotations

import random
import unicodedata
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from intakeboard import STANDARD_FAMILIES
from intakeboard.sources.schemas import SCHEMAS

EDGE_CASE_TITLES = [
    "",
    " ",
    "a > b",
    '"hi", ok',
    "a\tb",
    "two\nlines\r\n",
    "a\\b\\",
    "\\N",
    "\\t",
    "📎",
    "\0",
]
CUTOFF = datetime(2024, 1, 31, 1)


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file. Timestamps may be given as ISO 8601 strings."""
    schema = to_arrow_schema(SCHEMAS[table])
    records = [
        {
            field.name: (
                datetime.fromisoformat(value)
                if _is_timestamp_string(field, value)
                else value
            )
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(source_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all source tables. Omitted tables are empty, except course_family, which gets the standard families."""
    tables.setdefault("course_family", STANDARD_FAMILIES)
    for table in SCHEMAS:
        write_table(source_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(source_dir)


def make_students(*user_ids: int) -> list[tuple]:
    return [
        (user_id, f"u{user_id}", "student", f"u{user_id}@mail.example")
        for user_id in user_ids
    ]


def write_edge_case_tables(source_dir: Path, seed: int) -> str:
    return write_tables(source_dir, **generate_edge_case_tables(seed))


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Sample rows from small pools of edge-case values, so that ties, duplicates and boundary cases are frequent."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_timestamp(
        base_time: datetime | None, day_offsets: Sequence[int]
    ) -> datetime:
        minutes = rng.choice([0, 0, 30, 60, 5 * 60, 14 * 60, 23 * 60])
        jitter = rng.choice([0, 0, 0, -1, 1])
        return (base_time or CUTOFF) + timedelta(
            rng.choice(day_offsets), minutes=minutes, microseconds=jitter
        )

    # Targets are small enough for every red/amber/green status to occur; one family has zero capacity.
    plans = [(12, 8), (5, 2), (40, 0), (3, 3), (9, 5), (20, 7), (1, 1)]
    families = [
        (*family[:3], *plan, *family[5:])
        for family, plan in zip(STANDARD_FAMILIES, plans, strict=True)
    ]

    name_templates = [
        "AI 과정 {}기",
        "ai 과정 {}기",
        "프로덕트 블록체인 {}기",
        "그로스 {}기",
        "백엔드 {}기",
    ]
    names = [
        template.format(intake)
        for template in name_templates
        for intake in (1, 2, 3, 4, 6, "03", 0)
    ]
    names += [
        None,
        "",
        "Web3 AI 2기",
        "AI 알림",
        "AI 2기 TEST",
        "결제 AI 3기",
        f"AI {'9' * 19}기",
        "AI 과정 ２기",
    ]
    names += [
        "그로스 2기 ",
        unicodedata.normalize("NFD", "그로스 2기"),
        "그로스 2기",
        "그로스 -1기",
    ]
    rng.shuffle(names)
    products = [
        (
            product_id,
            name,
            maybe_null(random_timestamp(CUTOFF, [-330, -120, -40, -20, -20, -3, 0, 1])),
            maybe_null(
                random_timestamp(CUTOFF, [-100, -30, -4, -1, 0, 0, 5, 5, 20, 20])
            ),
            maybe_null(random_timestamp(CUTOFF, [0, 1, 30, 30, 30, 30])),
        )
        for product_id, name in enumerate(names, 1)
    ]
    steps = [
        (100 * product_id + position, maybe_null(product_id), maybe_null(step_order))
        for product_id in range(1, len(names) + 2)
        for position, step_order in enumerate(
            rng.choice([[], [1], [1, 2], [1, 2, 3], [0, 10, 10, 30], [1, 2, 3, 4]])
        )
    ]

    roles = ["student"] * 12 + ["admin", "ADMIN", "admin ", ""]
    emails = ["u{}@mail.example"] * 6 + [
        " U{}@Mail.example ",
        "u{}+x+y@mail.example",
        "u{}@staff.example",
    ]
    emails += [
        "u{}@STAFF.example",
        "u{}@staff.example ",
        "u{}",
        "+{}@mail.example",
        "u{}@@mail.example",
        "u{}@",
        "",
    ]
    users = [
        (
            user_id,
            maybe_null(f"u{user_id}"),
            maybe_null(rng.choice(roles)),
            maybe_null(rng.choice(emails).format(user_id // 3)),
        )
        for user_id in range(1, 151)
    ]

    statuses = ["applying"] * 4 + ["submitted"] * 5 + ["cancelled"]
    statuses += ["Submitted", "CANCELLED", "submitted ", "", "deleted"]

    def generate_application_values() -> tuple:
        product_id = rng.choice([1, 2, 3, *[rng.randint(1, len(names) + 2)] * 9])
        name = (
            names[product_id - 1]
            if product_id <= len(names) and rng.random() < 0.98
            else rng.choice(names)
        )
        return (
            maybe_null(rng.choice([1, 2, *[rng.randint(1, 155)] * 18])),
            maybe_null(product_id),
            maybe_null(name),
            maybe_null(
                rng.choice(
                    [
                        "gov_funding",
                        "GOV_FUNDING",
                        "gov_funding ",
                        *["self_pay"] * 4,
                        "unknown",
                    ]
                )
            ),
            maybe_null(rng.choice(statuses)),
            maybe_null(
                random_timestamp(
                    CUTOFF, [-325, -110, -30, -15, -9, -9, -9, -8, -7, -2, -1, 0]
                )
            ),
        )

    applications = [(2**40 + i, *generate_application_values()) for i in range(900)]
    submissions, forms = [], []
    for application_id, _, product_id, _, _, _, created_at in [
        *applications,
        (7, None, 1, None, None, None, None),
    ]:
        product_step_ids = [
            step_id for step_id, _, _ in steps if step_id // 100 == product_id
        ]
        for _ in range(rng.choice([0, 1, 3, 6, 12])):
            step_id = rng.choice(product_step_ids * 6 + [rng.choice(steps)[0], 5])
            row = (
                maybe_null(application_id),
                maybe_null(step_id),
                maybe_null(random_timestamp(created_at, [-1, 0, 0, 0, 1, 2, 7, 14])),
            )
            submissions += [row] * rng.choice([1, 1, 1, 2])
        for _ in range(rng.choice([0, 1, 2, 3, 7])):
            title = rng.choice(
                ["a", "b", "연락처", "Essay", "essay", rng.choice(EDGE_CASE_TITLES)]
            )
            row = (
                maybe_null(application_id),
                maybe_null(title),
                maybe_null(random_timestamp(created_at, [0, 0, 0, 0, 1, 7, 8, 16, 40])),
            )
            forms += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(submissions)
    rng.shuffle(forms)

    changes = []
    for change_id in range(1, 400):
        operation = rng.choice(
            ["insert", "update", "update", "update", "delete", "DELETE"]
        )
        values = (None,) * 6 if operation == "delete" else generate_application_values()
        change = (
            change_id,
            2**40 + rng.randint(780, 930),
            operation,
            random_timestamp(CUTOFF, [0, 1, 1, 3]),
            *values,
        )
        changes += [change] * rng.choice([1, 1, 1, 2])
    rng.shuffle(changes)

    # Random rows rarely qualify for a reminder, so add two normalized emails with two accounts each. Only the first qualifies.
    last_active_at = CUTOFF - timedelta(days=9)
    name = "백엔드 야간 1기"
    products.append(
        (
            99,
            name,
            last_active_at,
            CUTOFF + timedelta(days=3),
            CUTOFF + timedelta(days=30),
        )
    )
    steps += [(9901, 99, 1), (9902, 99, 2)]
    for user_id, status in {
        156: "applying",
        157: "Applying",
        158: "applying",
        159: "submitted",
    }.items():
        users.append(
            (user_id, None, "student", f"idle{user_id // 2}+{user_id}@mail.example")
        )
        applications.append(
            (user_id, user_id, 99, name, "gov_funding", status, last_active_at)
        )
        submissions.append((user_id, 9901, last_active_at))
        forms.append((user_id, "a", last_active_at))

    status_log = []
    for log_id in range(1, 1500):
        application_id, *_, created_at = rng.choice(
            [*applications[:500], *applications[:3] * 20, (7, None)]
        )
        status = maybe_null(rng.choice([*statuses, *["cancelled"] * 5]))
        status_log += [
            (
                log_id,
                application_id,
                status,
                random_timestamp(created_at, [-1, 0, 0, 1, 2, 7, 14]),
            )
        ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(status_log)

    return {
        "course_family": families,
        "product": products,
        "app_user": users,
        "application": applications,
        "application_step": steps,
        "application_step_submission": submissions,
        "application_form_submission": [
            (2**33 + i, *form) for i, form in enumerate(forms)
        ],
        "application_change": changes,
        "application_status_log": status_log,
    }


def _is_timestamp_string(field: pa.Field, value: object) -> bool:
    return pa.types.is_timestamp(field.type) and isinstance(value, str)
