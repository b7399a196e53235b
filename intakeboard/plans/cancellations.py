"""Cancellation metrics by funnel step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from intakeboard.functions.rules import all_not_null
from intakeboard.functions.times import HOUR, elapsed_time
from intakeboard.operators.applicants import cohort_applications
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.ordering import (
    exact_quantiles,
    with_window_measures,
    running_sum,
)
from intakeboard.operators.progress import first_submissions
from intakeboard.operators.scope import filter_by_applications
from intakeboard.operators.statuses import get_cancellations
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize


def cancellation_points(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cancellation counts and median hours to cancel, by cohort and number of steps completed at cancellation.

    `after_submitting` counts cancellations of submitted applications, and `undone` counts those later reverted.
    Steps and cancellations are unioned into one timeline to avoid a many-to-many join within each application.
    """
    data = Admissions(spark, source, settings)
    applications = cohort_applications(data).select(
        "application_id", "product_id", "created_at"
    )
    cancellations = materialize(
        lookup_join(get_cancellations(data), applications, "application_id")
    )
    step_counts = (
        first_submissions(filter_by_applications(data, cancellations))
        .filter(all_not_null("first_at"))
        .groupBy("application_id", col("first_at").alias("changed_at"))
        .agg(count("*").alias("steps"))
    )
    # Step rows have a null log_id, so they sort before a cancellation with the same timestamp.
    timeline = materialize(
        cancellations.withColumn("steps", lit(0)).unionByName(
            step_counts, allowMissingColumns=True
        )
    )
    with_steps_done = with_window_measures(
        timeline,
        ["application_id"],
        ["changed_at", "log_id"],
        steps_done=running_sum("steps"),
    )
    hours_to_cancel = elapsed_time("created_at", "changed_at", HOUR)
    cancel_events = materialize(
        with_steps_done.filter(all_not_null("log_id")).withColumn(
            "hours", hours_to_cancel
        )
    )

    group_keys = ["product_id", "steps_done"]
    flag_counts = (
        count_if(name).alias(name) for name in ("after_submitting", "undone")
    )
    medians = exact_quantiles(
        cancel_events.filter("hours >= 0"), group_keys, "hours", median_hours=0.5
    ).drop("count", "mean")
    return (
        cancel_events.groupBy(group_keys)
        .agg(count("*").alias("cancellations"), *flag_counts)
        .join(medians, group_keys, "left")
    )
