"""Parsing and normalization of cohort names and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    when,
)

_DIGITS_PATTERN = "[0-9]+"
_SINGLE_NUMBER_PATTERN = r"\A[^0-9]*([0-9]{1,18})[^0-9]*\z"


def parse_intake_number(name_col: str) -> Column:
    """Extract the number from a name with exactly one run of up to 18 digits (to fit a bigint); otherwise null."""
    return nullif(regexp_extract(name_col, _SINGLE_NUMBER_PATTERN, 1), lit("")).cast(
        "bigint"
    )


def replace_intake_number(name_col: str, number: Column) -> Column:
    """Replace each run of digits in the name with `number`, without zero padding."""
    return regexp_replace(name_col, lit(_DIGITS_PATTERN), number.cast("string"))


def series_key(name_col: str) -> Column:
    """Return the key shared by all cohorts in a series: the lowercased name with each number replaced by 0."""
    return regexp_replace(lower(name_col), _DIGITS_PATTERN, "0")


def extract_digits(name_col: Column | str) -> Column:
    return regexp_replace(name_col, "[^0-9]", "")


def normalize_email(email_col: str) -> Column:
    """Trim and lowercase an email address and strip its +tag. Returns null if the address is malformed."""
    address = lower(trim(email_col))
    local_part = substring_index(address, "@", 1)
    domain = substring_index(address, "@", -1)
    untagged = substring_index(local_part, "+", 1)
    has_one_at_sign = address == concat_ws("@", local_part, domain)
    return when(
        has_one_at_sign & (untagged != "") & (domain != ""),
        concat_ws("@", untagged, domain),
    )
