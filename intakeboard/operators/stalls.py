"""Operators for detecting stalled applicants and periods of inactivity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from intakeboard.functions.rules import all_not_null, inactive_step
from intakeboard.operators.applicants import cohort_applications
from intakeboard.operators.cohorts import named_cohorts
from intakeboard.operators.progress import latest_forms, max_step_orders, step_ranges
from intakeboard.sources.admissions import Admissions


def add_stall_threshold(cohorts: DataFrame, data: Admissions) -> DataFrame:
    """Add `last_step` and `threshold`, the step order below which an inactive application counts as stalled.

    Some course families allow inactivity one step earlier.
    """
    threshold = col("last_step") - data.families.stall_offset("cohort_name")
    return cohorts.join(max_step_orders(data), "product_id", "left").withColumn(
        "threshold", threshold
    )


def get_stall_candidates(data: Admissions) -> DataFrame:
    """Return cohort applications that have both a form and a known step, since only these can stall."""
    return (
        cohort_applications(data)
        .join(latest_forms(data), "application_id")
        .join(step_ranges(data), "application_id")
    )


def compute_stall_counts(data: Admissions) -> DataFrame:
    """Count stalled applicants per named cohort using the configured stall rule."""
    users_by_step = (
        get_stall_candidates(data)
        .select(
            "product_id",
            "user_id",
            inactive_step(data.settings.today, data.settings).alias("step"),
        )
        .filter(all_not_null("step"))
        .groupBy("product_id", "user_id")
        .agg(F.min("step").alias("step"))
        .groupBy("product_id", "step")
        .count()
    )
    stalled_count = F.sum(
        when(col("step") < col("threshold"), col("count")).otherwise(0)
    )
    return (
        add_stall_threshold(named_cohorts(data), data)
        .join(users_by_step, "product_id", "left")
        .groupBy("product_id", "cohort_name", "last_step", "threshold")
        .agg(stalled_count.alias("stalled"))
    )


def collect_form_dates(forms: DataFrame) -> DataFrame:
    """Collect each application's distinct form submission dates into a sorted array.

    The array size is bounded by the number of calendar days, regardless of the number of forms.
    """
    valid_forms = forms.filter(all_not_null("application_id", "submitted_at"))
    return valid_forms.groupBy("application_id").agg(
        sort_array(collect_set(to_date("submitted_at"))).alias("dates")
    )


def build_inactivity_periods(dates_col: str = "dates") -> Column:
    """Map sorted form dates to (last_active_date, resumed_date) structs; resumed_date is null for the ongoing period."""
    return transform(
        dates_col,
        lambda day, index: struct(
            day.alias("last_active_date"),
            get(dates_col, index + 1).alias("resumed_date"),
        ),
    )
