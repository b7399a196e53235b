"""Queries for the daily report and its components."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    struct,
    when,
)

from intakeboard.functions.messages import cohort_text
from intakeboard.functions.names import extract_digits
from intakeboard.functions.rules import (
    null_to_false,
    is_cancelled,
    is_staff,
    is_submitted,
    inactive_step,
)
from intakeboard.functions.times import days_between
from intakeboard.operators.changes import apply_changes, get_latest_changes
from intakeboard.operators.cohorts import named_cohorts, open_products, reported_cohorts
from intakeboard.operators.feed import placeholders, report_messages
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.predecessors import (
    final_counts,
    with_predecessor,
    with_predecessor_metrics,
)
from intakeboard.operators.progress import (
    latest_forms,
    max_step_orders,
    known_step_submissions,
)
from intakeboard.operators.scope import filter_by_applications, filter_by_cohorts
from intakeboard.operators.scorecard import (
    GRADE_COLUMNS,
    compute_funnel_counts,
    build_scorecards,
    add_traffic_lights,
)
from intakeboard.operators.stalls import (
    get_stall_candidates,
    compute_stall_counts,
    add_stall_threshold,
)
from intakeboard.settings import DEFAULT_SETTINGS, Settings, StallRule
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize
from intakeboard.sources.id_sets import IdSet


def cohort_scorecard(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all daily report metrics, one row per recruiting cohort that has applicants."""
    return build_scorecards(Admissions(spark, source, settings)).drop("report_date")


def open_cohorts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the state-funded cohorts that are currently recruiting, with the days since opening and until closing."""
    products = open_products(Admissions(spark, source, settings))
    return products.select(
        "product_id",
        "product_name",
        "apply_start_date",
        "elapsed_days",
        "remaining_days",
    )


def cohort_funnel_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return started, completed and cancelled counts per cohort, with the daily change and the conversion rate."""
    return compute_funnel_counts(Admissions(spark, source, settings))


def cohort_lights(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Grade each cohort red, yellow or green against its target, its capacity and the conversion bands."""
    data = Admissions(spark, source, settings)
    graded = add_traffic_lights(compute_funnel_counts(data), data)
    return graded.select(
        "product_id", "family_code", "completed", "conversion_pct", *GRADE_COLUMNS
    )


def stalled_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the applicants in each cohort who submitted an early step and whose latest form is over a week old.

    This is the count shown in the report. It includes applicants who later completed or cancelled.
    """
    return compute_stall_counts(Admissions(spark, source, settings))


def stalled_documented(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the stricter stall count: not cancelled, highest step below the threshold, idle for a week or more."""
    counts = compute_stall_counts(
        Admissions(spark, source, replace(settings, stall_rule=StallRule.DOCUMENTED))
    )
    return counts.select(
        "product_id",
        "cohort_name",
        "threshold",
        col("stalled").alias("stalled_documented"),
    )


def stalled_users(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the users in the report's stall count under the configured stall rule, for follow-up.

    Each row has the highest step submitted below the threshold and the latest form of the user's stalled applications.
    """
    data = Admissions(spark, source, settings)
    cohorts = materialize(add_stall_threshold(named_cohorts(data), data))
    applications = lookup_join(
        data.applications, cohorts.select("product_id", "threshold"), "product_id"
    )
    orders_below_threshold = F.filter("orders", lambda order: order < col("threshold"))
    step_progress = (
        known_step_submissions(data)
        .groupBy("application_id")
        .agg(collect_set("step_order").alias("orders"))
        .join(applications, "application_id")
        .withColumns({"min_step": array_min("orders"), "max_step": array_max("orders")})
        .withColumn("step_reached", array_max(orders_below_threshold))
    )
    form = struct(
        col("last_form_id").alias("form_id"),
        col("last_form_title").alias("title"),
        col("last_form_at").alias("submitted_at"),
    )
    stalled = (
        step_progress.join(latest_forms(data), "application_id")
        .filter(inactive_step(settings.today, settings) < col("threshold"))
        .groupBy("product_id", "user_id")
        .agg(F.max("step_reached").alias("step_reached"), F.max(form).alias("form"))
    )
    enriched = lookup_join(
        lookup_join(stalled, data.users.filter(~is_staff(settings)), "user_id"),
        cohorts,
        "product_id",
    )
    idle_days = days_between("form.submitted_at", settings.today).alias("idle_days")
    return enriched.select(
        "product_id",
        "user_id",
        "user_name",
        "cohort_name",
        "step_reached",
        "form.*",
        idle_days,
    )


def stall_breakdown(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each cohort's stall count by user status: any application submitted, all cancelled, or unfinished.

    The report's count ignores application status. Only the `unfinished` group needs a reminder.
    """
    data = Admissions(spark, source, settings)
    user_keys = ["product_id", "user_id"]
    inactive_steps = (
        get_stall_candidates(data)
        .groupBy(user_keys)
        .agg(F.min(inactive_step(settings.today, settings)).alias("step"))
    )
    stalled = lookup_join(
        inactive_steps, add_stall_threshold(named_cohorts(data), data), "product_id"
    ).filter("step < threshold")
    status = (
        when(bool_or(is_submitted()), "submitted")
        .when(bool_and(null_to_false(is_cancelled())), "cancelled")
        .otherwise("unfinished")
    )
    user_statuses = data.applications.groupBy(user_keys).agg(status.alias("standing"))
    status_counts = [
        count_if(col("standing") == name).alias(name)
        for name in ("submitted", "cancelled", "unfinished")
    ]
    return (
        stalled.join(user_statuses, user_keys)
        .groupBy("product_id")
        .agg(count("*").alias("stalled"), *status_counts)
    )


def previous_cohort_link(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the name of each cohort's previous intake and the matching product.

    A name whose digits cannot be parsed as a single number is returned unchanged and is not looked up.
    """
    data = Admissions(spark, source, settings)
    is_unparseable = (col("prev_status") == "unparsed") & (
        extract_digits("cohort_name") != ""
    )
    prev_name = (
        when(is_unparseable, col("cohort_name"))
        .otherwise(col("prev_name"))
        .alias("prev_name")
    )
    linked = with_predecessor(named_cohorts(data), data)
    return linked.select(
        "product_id", "cohort_name", "prev_status", prev_name, "prev_product_id"
    )


def previous_cohort_comparison(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the final applicant, completion and conversion metrics of each cohort's previous intake."""
    data = Admissions(spark, source, settings)
    comparison = with_predecessor_metrics(
        with_predecessor(named_cohorts(data), data), final_counts(data)
    )
    previous_steps = max_step_orders(data).toDF("prev_product_id", "prev_last_step")
    return lookup_join(comparison, previous_steps, "prev_product_id", "left").select(
        "product_id",
        "prev_status",
        "prev_product_id",
        "prev_started",
        "prev_completed",
        "prev_last_step",
        "prev_conversion_pct",
    )


def previous_cohort_stride(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cohort's predecessor, skipping the concurrent intake when intakes open in pairs."""
    data = Admissions(spark, source, replace(settings, use_stride=True))
    comparison = with_predecessor_metrics(
        with_predecessor(named_cohorts(data), data), final_counts(data)
    )
    return comparison.select(
        "product_id",
        "cohort_name",
        "stride",
        "prev_status",
        "prev_name",
        "prev_product_id",
        "prev_started",
    )


def report_restatement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return before and after counts at today's cutoff for cohorts whose counts differ after applying the change log."""
    data = Admissions(spark, source, settings)
    latest_changes = materialize(get_latest_changes(data.changes))
    # Only cohorts that a changed application belongs to, before or after the change, can differ.
    replaced = IdSet(latest_changes, "application_id").keep(data.applications)
    affected = filter_by_cohorts(
        data, replaced.select("product_id").union(latest_changes.select("product_id"))
    )
    applications = materialize(affected.applications)
    submitted = applications.unionByName(
        latest_changes, allowMissingColumns=True
    ).filter(is_submitted())
    data = data.using(
        application_step_submission=materialize(
            filter_by_applications(data, submitted).submissions
        )
    )
    snapshots = {
        "before": applications,
        "after": apply_changes(applications, latest_changes),
    }
    metrics = ["started", "completed", "cancelled"]
    before, after = (
        compute_funnel_counts(data.using(application=df)).withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in metrics}
        )
        for suffix, df in snapshots.items()
    )
    has_changed = reduce(
        or_, (col(f"{metric}_before") != col(f"{metric}_after") for metric in metrics)
    )
    restated = before.join(after, "product_id", "full").fillna(0).filter(has_changed)
    return restated.select(
        "product_id",
        *(f"{metric}_{suffix}" for metric in metrics for suffix in snapshots),
    )


def cohort_messages(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Render each reported cohort's scorecard as chat message text."""
    scorecard = cohort_scorecard(spark, source, settings)
    return scorecard.select(
        "product_id", "cohort_name", cohort_text().alias("message_text")
    )


def placeholder_messages(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a "recruiting is being prepared" message for each course family without a reported cohort."""
    data = Admissions(spark, source, settings)
    return placeholders(reported_cohorts(data), data)


def report_feed(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Preview all of today's report messages in order, without storing them."""
    data = Admissions(spark, source, settings)
    return report_messages(build_scorecards(data), data).drop("subject")


def report_header(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Preview the report with the optional header message, which shows the local hour of the run."""
    return report_feed(spark, source, replace(settings, header=True))
