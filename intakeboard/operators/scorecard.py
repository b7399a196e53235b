"""Compute the daily report metrics for all cohorts in a single query plan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    sort_array,
    struct,
    when,
)

from intakeboard.functions.grading import (
    capacity_light,
    conversion_light,
    percent,
    target_light,
)
from intakeboard.functions.rules import (
    is_cancelled,
    is_not_cancelled,
    is_submitted,
    all_not_null,
    inactive_step,
)
from intakeboard.functions.times import timestamp_ntz_lit, report_date
from intakeboard.operators.applicants import cohort_applications
from intakeboard.operators.cohorts import COHORT_DAY_KEYS, reported_cohorts
from intakeboard.operators.joins import count_distinct_users, lookup_join
from intakeboard.operators.predecessors import (
    final_count_conditions,
    with_predecessor,
    with_predecessor_metrics,
)
from intakeboard.operators.progress import completed_applications, add_progress_columns
from intakeboard.operators.stalls import add_stall_threshold
from intakeboard.sources.admissions import Admissions
from intakeboard.sources.folders import materialize
from intakeboard.sources.id_sets import IdSet

FUNNEL_COUNTS = [
    "started",
    "started_yesterday",
    "started_delta",
    "completed",
    "completed_yesterday",
    "completed_delta",
    "cancelled",
]
GRADE_COLUMNS = [
    "target_count",
    "capacity",
    "fill_pct",
    "target_light",
    "capacity_light",
    "conversion_light",
]
PREVIOUS_COHORT_COLUMNS = [
    "prev_status",
    "prev_product_id",
    "prev_started",
    "prev_completed",
    "prev_conversion_pct",
]
SCORECARD_COLUMNS = [
    "product_id",
    "cohort_name",
    "family_code",
    "elapsed_days",
    "remaining_days",
    *FUNNEL_COUNTS,
    "stalled",
    "conversion_pct",
    *GRADE_COLUMNS,
    *PREVIOUS_COHORT_COLUMNS,
]


def build_scorecards(data: Admissions, days: Sequence[date] = ()) -> DataFrame:
    """Return one row per report_date and reported cohort for the given dates, defaulting to today.

    Cohorts are resolved first from the smaller tables. Submissions and forms are then scanned once, filtered to the
    applications of those cohorts and their predecessors. Statuses and last forms always reflect the current state,
    so the scorecard for a past date is not a point-in-time snapshot.
    """
    cohorts = materialize(
        with_predecessor(add_stall_threshold(reported_cohorts(data, days), data), data)
    )
    counts = materialize(_count_users(cohorts, data))
    current_count_columns = ["completed", "completed_yesterday", "cancelled", "stalled"]
    with_counts = cohorts.join(
        counts.select(*COHORT_DAY_KEYS, *current_count_columns), COHORT_DAY_KEYS
    )
    with_prev_metrics = with_predecessor_metrics(
        with_counts, counts.filter(col("report_date").isNull())
    )
    return add_traffic_lights(
        add_deltas_and_conversion_rate(with_prev_metrics), data
    ).select("report_date", *SCORECARD_COLUMNS)


def compute_completed_counts(data: Admissions, **days_back: int) -> DataFrame:
    """Count the applicants per product who completed before each cutoff, given as a number of days ago."""
    completed_at = col("completed_at")
    conditions = {
        name: completed_at < timestamp_ntz_lit(data.settings.cutoff(days))
        for name, days in days_back.items()
    }
    return count_distinct_users(
        completed_applications(data), ["product_id"], **conditions
    )


def compute_funnel_counts(data: Admissions) -> DataFrame:
    """Return today's started, completed and cancelled counts and conversion rate per named cohort, open or not."""
    before_today_cutoff, before_yesterday_cutoff = (
        col("created_at") < timestamp_ntz_lit(data.settings.cutoff(days_back))
        for days_back in (0, 1)
    )
    name = when(before_today_cutoff, col("product_name"))
    cancelled_user_id = when(is_cancelled(), col("user_id"))
    counts = (
        cohort_applications(data)
        .groupBy("product_id", name.alias("name"), cancelled_user_id.alias("canceller"))
        .agg(
            count_if(before_today_cutoff).alias("today"),
            count_if(before_yesterday_cutoff).alias("yesterday"),
        )
        .groupBy("product_id")
        .agg(
            F.min("name").alias("cohort_name"),
            F.sum("today").alias("started"),
            F.sum("yesterday").alias("started_yesterday"),
            count_distinct("canceller").alias("cancelled"),
        )
        .filter(all_not_null("cohort_name"))
        .join(
            compute_completed_counts(data, completed=0, completed_yesterday=1),
            "product_id",
            "left",
        )
        .fillna(0, ["completed", "completed_yesterday"])
    )
    return add_deltas_and_conversion_rate(counts).select(
        "product_id", "cohort_name", *FUNNEL_COUNTS, "conversion_pct"
    )


def add_deltas_and_conversion_rate(counts: DataFrame) -> DataFrame:
    """Add the day-over-day deltas and the conversion rate."""
    deltas = {
        f"{name}_delta": col(name) - col(f"{name}_yesterday")
        for name in ("started", "completed")
    }
    return counts.withColumns(
        {**deltas, "conversion_pct": percent("completed", "started")}
    )


def add_traffic_lights(cohorts: DataFrame, data: Admissions) -> DataFrame:
    """Add the family's code, target and capacity, the fill rate and the three red/amber/green (RAG) statuses."""
    bands = data.settings.bands
    rag_statuses = {
        "target_light": target_light(bands),
        "capacity_light": capacity_light(bands),
        "conversion_light": conversion_light(bands),
    }
    with_targets = cohorts.withColumns(
        data.families.first_match(
            "cohort_name", "family_code", "target_count", "capacity"
        )
    )
    return with_targets.withColumn(
        "fill_pct", percent("completed", "capacity")
    ).withColumns(rag_statuses)


def _count_users(cohorts: DataFrame, data: Admissions) -> DataFrame:
    """Count distinct users per cohort and report_date. Rows with a null report_date hold predecessors' final counts."""
    settings = data.settings
    current_cohorts = cohorts.select(*COHORT_DAY_KEYS, "last_step", "threshold")
    predecessors = cohorts.select(col("prev_product_id").alias("product_id")).dropna()
    products_in_scope = (
        current_cohorts.unionByName(predecessors, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.max("last_step").alias("last_step"),
            sort_array(collect_set(struct("report_date", "threshold"))).alias(
                "reports"
            ),
        )
    )
    applications = data.applications.select(
        "application_id", "product_id", "user_id", "applying_status"
    )
    is_reported = isnotnull(array_max("reports.report_date"))
    applications_in_scope = lookup_join(
        applications, products_in_scope, "product_id"
    ).filter(is_reported | is_not_cancelled())
    eligible_applications = materialize(data.applicants.keep(applications_in_scope))
    # Predecessor counts need only the steps of submitted applications, and no forms.
    ids_needing_steps = IdSet(
        eligible_applications.filter(is_reported | is_submitted()), "application_id"
    )
    ids_needing_forms = IdSet(
        eligible_applications.filter(is_reported), "application_id"
    )
    data = data.using(
        application_step_submission=ids_needing_steps.keep(data.submissions),
        application_form_submission=ids_needing_forms.keep(data.forms),
    )
    completed_on = report_date("completed_at", settings)
    return count_distinct_users(
        add_progress_columns(eligible_applications, data).select(
            "*", inline("reports")
        ),
        COHORT_DAY_KEYS,
        completed=completed_on <= col("report_date"),
        completed_yesterday=completed_on < col("report_date"),
        cancelled=is_cancelled(),
        stalled=inactive_step("report_date", settings) < col("threshold"),
        **final_count_conditions(),
    )
