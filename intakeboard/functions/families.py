"""Course families: course categories identified by a keyword in the cohort name.

Families are configuration, so they are read once and converted to column expressions. Joining on "name contains
keyword" would instead add a nested loop join to every query plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

MAX_FAMILIES = 500
NO_FAMILY = "none"


class Family(NamedTuple):
    family_code: str
    priority: int
    keyword: str
    target_count: int
    capacity: int
    stall_offset: int
    stride: int
    display_name: str
    display_order: int


# The school's standard course families, each with its keyword, target, capacity and display name.
STANDARD_FAMILIES = (
    Family("ai", 1, "AI", 396, 120, 1, 2, "AI 부트캠프", 1),
    Family("product", 2, "프로덕트", 165, 50, 0, 1, "프로덕트 매니지먼트 부트캠프", 2),
    Family("growth", 3, "그로스", 264, 80, 0, 1, "그로스 마케팅 부트캠프", 3),
    Family("blockchain", 4, "블록체인", 149, 45, 1, 1, "블록체인 부트캠프", 6),
    Family("frontend", 5, "프론트엔드", 462, 140, 0, 1, "프론트엔드 부트캠프", 4),
    Family("backend", 6, "백엔드", 462, 140, 0, 1, "백엔드 부트캠프", 5),
    Family("devops", 7, "DevOps", 165, 50, 0, 1, "데브옵스 부트캠프", 7),
)


class CourseFamilies:
    """Course families sorted by ascending priority. Keywords are matched as case-sensitive literal substrings."""

    def __init__(self, families: Iterable[Family]):
        self._families = sorted(
            families, key=lambda family: (family.priority, family.family_code)
        )

    @classmethod
    def from_table(cls, course_family_df: DataFrame) -> CourseFamilies:
        rows = course_family_df.select(*Family._fields).take(MAX_FAMILIES + 1)
        if len(rows) > MAX_FAMILIES:
            raise ValueError(
                f"course_family is a settings table and may hold at most {MAX_FAMILIES} rows"
            )
        return cls(Family(*row) for row in rows)

    def __iter__(self) -> Iterator[Family]:
        return iter(self._families)

    def first_match(self, name_col: Column | str, *fields: str) -> dict[str, Column]:
        """Return the given fields of the first family whose keyword occurs in the name, or nulls if none matches."""
        matches = self._matches(name_col)
        return {
            field: coalesce(
                *(
                    when(is_match, getattr(family, field))
                    for family, is_match in matches
                ),
                _typed_null(field),
            )
            for field in fields
        }

    def code(self, name_col: Column | str) -> Column:
        return self.first_match(name_col, "family_code")["family_code"]

    def all_codes(self, name_col: Column | str) -> Column:
        """Return the codes of all matching families in priority order."""
        codes = [
            when(is_match, family.family_code)
            for family, is_match in self._matches(name_col)
        ]
        return array_compact(array(*codes, _typed_null("family_code")))

    def stall_offset(self, name_col: Column | str) -> Column:
        """Return the largest stall offset among matching families, or 0 if none matches."""
        by_offset = sorted(
            self._matches(name_col), key=lambda match: -match[0].stall_offset
        )
        return coalesce(
            *(when(is_match, family.stall_offset) for family, is_match in by_offset),
            lit(0),
        )

    def _matches(self, name_col: Column | str) -> list[tuple[Family, Column]]:
        name_col = col(name_col) if isinstance(name_col, str) else name_col
        return [
            (family, name_col.contains(family.keyword)) for family in self._families
        ]


def _typed_null(field: str) -> Column:
    return lit(None).cast(
        "string" if field in ("family_code", "keyword", "display_name") else "int"
    )
