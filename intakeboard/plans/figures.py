"""Individual scorecard metrics for every named cohort.

Use these when only one metric is needed: Spark prunes the joins and scans that only the other metrics require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intakeboard.operators.cohorts import named_cohorts, start_counts
from intakeboard.operators.progress import max_step_orders
from intakeboard.operators.stalls import add_stall_threshold
from intakeboard.plans.report import (
    cohort_funnel_counts,
    cohort_lights,
    previous_cohort_comparison,
    previous_cohort_link,
    stalled_counts,
)
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source


def started(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count applications of any status created before today's cutoff, and derive the cohort name from them."""
    return start_counts(Admissions(spark, source, settings)).select(
        "product_id", "cohort_name", "started"
    )


def started_yesterday(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count applications created before yesterday's cutoff."""
    return start_counts(Admissions(spark, source, settings)).select(
        "product_id", "started_yesterday"
    )


def completed(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count users with a submitted application whose last step was before today's cutoff."""
    return cohort_funnel_counts(spark, source, settings).select(
        "product_id", "completed"
    )


def completed_yesterday(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count users who had completed by yesterday's cutoff, based on their current application status."""
    return cohort_funnel_counts(spark, source, settings).select(
        "product_id", "completed_yesterday"
    )


def daily_delta(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the day-over-day change in the started and completed counts."""
    return cohort_funnel_counts(spark, source, settings).select(
        "product_id", "started_delta", "completed_delta"
    )


def cancelled(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count users with a cancelled application, including those who reapplied."""
    return cohort_funnel_counts(spark, source, settings).select(
        "product_id", "cancelled"
    )


def conversion_rate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return completed users as a percentage of started applications."""
    return cohort_funnel_counts(spark, source, settings).select(
        "product_id", "conversion_pct"
    )


def last_step(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the maximum step order for each product that has steps."""
    return max_step_orders(Admissions(spark, source, settings))


def stall_threshold(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the step order below which an inactive application counts as stalled."""
    data = Admissions(spark, source, settings)
    return add_stall_threshold(named_cohorts(data), data)


def stalled(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count users with a stalled application."""
    return stalled_counts(spark, source, settings).select("product_id", "stalled")


def target_light(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the RAG (red/amber/green) status of completions against the recruiting target."""
    return cohort_lights(spark, source, settings).select(
        "product_id", "completed", "target_count", "target_light"
    )


def capacity_light(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return completions as a percentage of capacity, with the corresponding RAG status."""
    return cohort_lights(spark, source, settings).select(
        "product_id", "capacity", "fill_pct", "capacity_light"
    )


def conversion_light(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the RAG status of the conversion rate."""
    return cohort_lights(spark, source, settings).select(
        "product_id", "conversion_pct", "conversion_light"
    )


def previous_cohort_name(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the expected name of the previous intake."""
    return previous_cohort_link(spark, source, settings).select(
        "product_id", "cohort_name", "prev_name"
    )


def previous_started(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count users with a non-cancelled application to the previous intake."""
    return _select_previous_metric(spark, source, settings, "prev_started")


def previous_completed(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count users with a submitted application to the previous intake that has at least one step submission."""
    return _select_previous_metric(spark, source, settings, "prev_completed")


def previous_last_step(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the maximum step order of the previous intake."""
    return _select_previous_metric(spark, source, settings, "prev_last_step")


def previous_conversion_rate(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the final conversion rate of the previous intake."""
    return _select_previous_metric(spark, source, settings, "prev_conversion_pct")


def _select_previous_metric(
    spark: SparkSession, source: Source, settings: Settings, figure: str
) -> DataFrame:
    return previous_cohort_comparison(spark, source, settings).select(
        "product_id", "prev_product_id", figure
    )
