"""Compute application progress from step and form submissions.

Submissions and forms are pre-aggregated to one or a few rows per application before being joined to the applications,
so an application with many rows in either table cannot skew the join.

The report joins submissions to steps on step_id only, so a step from another cohort still counts by its step_order.
The step analyses use `product_step_submissions`, which allows a join to exclude those steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, row_number, when

from intakeboard.functions.rules import is_submitted, all_not_null
from intakeboard.operators.applicants import cohort_applications
from intakeboard.operators.joins import lookup_join
from intakeboard.sources.admissions import Admissions
from intakeboard.sources.folders import materialize


def max_step_orders(data: Admissions) -> DataFrame:
    """Return the maximum step order of each product that has steps."""
    return (
        data.steps.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.max("step_order").alias("last_step"))
    )


def step_orders(data: Admissions) -> DataFrame:
    """Return the distinct non-null (product_id, step_order) pairs."""
    return data.steps.select("product_id", "step_order").dropna().distinct()


def ranked_steps(data: Admissions) -> DataFrame:
    """Return ordered steps with `stage`, the dense rank of step_order per product, and `stages`, the stage count.

    The result is materialized so that Spark knows its size and can broadcast it instead of shuffling the submissions.
    """
    product_window = Window.partitionBy("product_id")
    stage_columns = {
        "stage": row_number().over(product_window.orderBy("step_order")).cast("bigint"),
        "stages": count("*").over(product_window),
    }
    return materialize(
        lookup_join(
            data.steps,
            step_orders(data).withColumns(stage_columns),
            ["product_id", "step_order"],
        )
    )


def known_step_submissions(data: Admissions) -> DataFrame:
    """Return submissions of known steps: application_id, step_id, handed_in_at, step_product_id and step_order."""
    submissions = data.submissions.filter(
        all_not_null("application_id")
    ).withColumnRenamed("created_at", "handed_in_at")
    return lookup_join(
        submissions,
        data.steps.withColumnRenamed("product_id", "step_product_id"),
        "step_id",
    )


def product_step_submissions(data: Admissions) -> DataFrame:
    """Return submissions of ordered steps with the step's product_id.

    Join the result to applications on both application_id and product_id.
    """
    return (
        known_step_submissions(data)
        .filter(all_not_null("step_order"))
        .withColumnRenamed("step_product_id", "product_id")
    )


def first_submissions(data: Admissions) -> DataFrame:
    """Return the step_order and earliest submission time per application_id and known submitted step.

    `first_at` is null if none of the submissions has a timestamp.
    """
    submissions = data.submissions.filter(all_not_null("application_id", "step_id"))
    earliest = submissions.groupBy("application_id", "step_id").agg(
        F.min("created_at").alias("first_at")
    )
    return (
        lookup_join(earliest, data.steps.drop("product_id"), "step_id")
        .drop("step_id")
        .withColumn("has_step", lit(True))
    )


def step_ranges(data: Admissions) -> DataFrame:
    """Return the minimum and maximum step order of each application that has submitted a known step."""
    return (
        known_step_submissions(data)
        .withColumn("has_step", lit(True))
        .groupBy("application_id")
        .agg(*_step_range_aggregates())
    )


def latest_forms(data: Admissions) -> DataFrame:
    """Return each application's form with the highest ID. With late-arriving rows, this may not be the newest form."""
    return (
        data.forms.filter(all_not_null("application_id"))
        .groupBy("application_id")
        .agg(
            F.max("form_id").alias("last_form_id"),
            max_by("submitted_at", "form_id").alias("last_form_at"),
            max_by("title", "form_id").alias("last_form_title"),
        )
    )


def completed_applications(data: Admissions) -> DataFrame:
    """Return applicants' submitted applications that have a submission for their cohort's last step.

    `completed_at` is the time of the earliest such submission, or null if none has a timestamp.
    """
    submitted = lookup_join(
        cohort_applications(data).filter(is_submitted()),
        max_step_orders(data),
        "product_id",
    )
    submissions_by_step = known_step_submissions(data).groupBy(
        "application_id", col("step_order").alias("last_step")
    )
    return submitted.join(
        submissions_by_step.agg(F.min("handed_in_at").alias("completed_at")),
        ["application_id", "last_step"],
    )


def user_completions(data: Admissions) -> DataFrame:
    """Return the earliest non-null `completed_at` per product_id and user_id."""
    completions = completed_applications(data).filter(all_not_null("completed_at"))
    return completions.groupBy("product_id", "user_id").agg(
        F.min("completed_at").alias("completed_at")
    )


def add_progress_columns(applications: DataFrame, data: Admissions) -> DataFrame:
    """Add each application's steps_done, step range, completed_at and last form.

    The input must include application_id, applying_status and the cohort's last_step. Every input column is duplicated
    for each submitted step, so drop unneeded columns first.
    """
    is_completion = is_submitted() & (col("step_order") == col("last_step"))
    return (
        applications.join(first_submissions(data), "application_id", "left")
        .groupBy(applications.columns)
        .agg(
            count("has_step").alias("steps_done"),
            *_step_range_aggregates(),
            F.min(when(is_completion, col("first_at"))).alias("completed_at"),
        )
        .join(latest_forms(data), "application_id", "left")
    )


def get_activity_events(data: Admissions) -> DataFrame:
    """Return application_id and active_at for all timestamped forms and step submissions, including unknown steps."""
    submissions = data.submissions.select(
        "application_id", col("created_at").alias("active_at")
    )
    forms = data.forms.select("application_id", col("submitted_at").alias("active_at"))
    return submissions.union(forms).filter(all_not_null("application_id", "active_at"))


def _step_range_aggregates() -> list[Column]:
    step_order = col("step_order")
    return [
        bool_or("has_step").alias("has_step"),
        F.min(step_order).alias("min_step"),
        F.max(step_order).alias("max_step"),
    ]
