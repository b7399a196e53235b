"""Applicant and cohort predicates. String comparisons ignore case but not whitespace, and never match nulls."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lower, to_date, when

from intakeboard.functions.times import days_between, hours_interval
from intakeboard.settings import Settings, StallRule

# Values of the applying_status column.
APPLYING = "applying"
SUBMITTED = "submitted"
CANCELLED = "cancelled"


def normalized_status() -> Column:
    return lower("applying_status")


def is_submitted() -> Column:
    return normalized_status() == SUBMITTED


def is_cancelled() -> Column:
    return normalized_status() == CANCELLED


def is_not_cancelled() -> Column:
    """True if the application's status is non-null and not cancelled."""
    return normalized_status() != CANCELLED


def is_funded(settings: Settings) -> Column:
    return lower("payment_type") == settings.funded_payment.lower()


def is_staff(settings: Settings) -> Column:
    """True for staff, false for applicants, and null if a missing role or email makes the result unknown."""
    has_staff_role = lower("user_role") == settings.staff_role.lower()
    return has_staff_role | lower("email").endswith(f"@{settings.staff_domain.lower()}")


def has_allowed_name(settings: Settings) -> Column:
    """True if the product name is non-null and contains no blocked word."""
    name = lower("product_name")
    return reduce(
        and_,
        (~name.contains(word.lower()) for word in settings.blocked_words),
        name.isNotNull(),
    )


def has_opened(now: Column) -> Column:
    return to_date("apply_start_date").cast("timestamp_ntz") < now


def has_closed(now: Column, settings: Settings) -> Column:
    """True once applications have closed, at local midnight. Opening and course start use UTC midnight instead."""
    return to_date("apply_end_date") < to_date(
        now + hours_interval(settings.utc_offset_hours)
    )


def has_course_started(now: Column) -> Column:
    return to_date("service_start_date") <= to_date(now)


def is_recruiting(now: Column, settings: Settings) -> Column:
    return has_opened(now) & ~has_closed(now, settings) & ~has_course_started(now)


def is_idle(last_form_at: str, day: str | date, settings: Settings) -> Column:
    """True if the number of calendar days from the last form submission to `day` exceeds the idle limit."""
    return days_between(last_form_at, day) > settings.idle_limit_days


def inactive_step(day: str | date, settings: Settings) -> Column:
    """Return the step at which an application is inactive as of `day`, or null if it is not inactive.

    The application is stalled if this step is below its cohort's threshold. Requires the last_form_at, min_step and
    max_step columns.
    """
    if settings.stall_rule is StallRule.DOCUMENTED:
        return when(
            is_not_cancelled()
            & (days_between("last_form_at", day) >= settings.idle_limit_days),
            col("max_step"),
        )
    return when(is_idle("last_form_at", day, settings), col("min_step"))


def null_to_false(condition: Column) -> Column:
    """Return the condition with nulls treated as false."""
    return condition.eqNullSafe(True)


def all_not_null(*columns: str) -> Column:
    """True if all the columns are non-null. Unlike `dropna`, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, map(isnotnull, columns))
