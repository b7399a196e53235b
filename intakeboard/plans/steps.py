"""Queries on progress through a cohort's steps: funnels, wait times, completion order and survival analysis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    product,
    to_date,
    try_divide,
    when,
)

from intakeboard.functions.rules import all_not_null
from intakeboard.functions.times import HOUR, days_between, elapsed_time, hours_interval
from intakeboard.operators.applicants import cohort_applications, product_families
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.ordering import (
    exact_quantiles,
    with_window_measures,
    row_number,
)
from intakeboard.operators.progress import (
    completed_applications,
    product_step_submissions,
    ranked_steps,
    step_orders,
    user_completions,
)
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize, release_materialized
from intakeboard.sources.id_sets import bit_mask, block_index

_APPLICATION_KEYS = ["application_id", "product_id"]


def step_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per cohort and step order, count the users who submitted the step, reached or passed it, and stopped at it."""
    data = Admissions(spark, source, settings)
    step_keys = ["product_id", "step_order"]
    step_desc_window = Window.partitionBy("product_id").orderBy(desc("step_order"))
    reached = F.sum("stopped_here").over(step_desc_window)
    has_next_step = F.row_number().over(step_desc_window) > 1
    continue_rate = when(
        has_next_step, try_divide(reached - col("stopped_here"), reached)
    )
    return (
        step_orders(data)
        .join(_count_users_per_step(data), step_keys, "left")
        .fillna(0)
        .select(
            *step_keys,
            "handed_in",
            reached.alias("reached"),
            "stopped_here",
            continue_rate.alias("continue_rate"),
        )
    )


def ordered_step_funnel(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    within_hours: int = 14 * 24,
) -> DataFrame:
    """Per cohort and stage, count the applications that passed all stages up to it, in order and within `within_hours`.

    Stages are a cohort's distinct step orders, numbered from 1. A step that was submitted too early still counts if
    it was resubmitted in the correct order.
    """
    data = Admissions(spark, source, settings)
    steps = ranked_steps(data)
    applications = cohort_applications(data).filter(all_not_null("created_at"))
    initial_state = applications.select(
        "application_id",
        "product_id",
        lit(1).alias("next_stage"),
        col("created_at").alias("not_before"),
        (col("created_at") + hours_interval(within_hours)).alias("deadline"),
    )
    last_stages = _get_last_stage_passed(
        initial_state,
        data.submissions.withColumnRenamed("created_at", "handed_in_at"),
        steps,
    )
    exit_counts = last_stages.groupBy("product_id", "stage").agg(
        count("*").alias("ended_here")
    )
    entry_counts = applications.groupBy("product_id").agg(count("*").alias("entered"))
    reached = F.sum("ended_here").over(
        Window.partitionBy("product_id").orderBy(desc("stage"))
    )
    return (
        steps.select("product_id", "stage", "step_order")
        .distinct()
        .join(entry_counts, "product_id", "left")
        .join(exit_counts, ["product_id", "stage"], "left")
        .fillna(0)
        .select(
            "product_id", "stage", "step_order", "entered", reached.alias("reached")
        )
    )


def step_wait_times(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per cohort and step order, compute the mean, exact median and exact 90th percentile of hours to submission.

    Wait time is measured from the first submission of the nearest earlier step, or else from application creation.
    """
    data = Admissions(spark, source, settings)
    step_window = Window.partitionBy(*_APPLICATION_KEYS).orderBy("step_order")
    wait_times = (
        product_step_submissions(data)
        .filter(all_not_null("handed_in_at"))
        .groupBy(*_APPLICATION_KEYS, "step_order")
        .agg(F.min("handed_in_at").alias("first_at"))
        .join(cohort_applications(data), _APPLICATION_KEYS)
        .withColumn("since", coalesce(lag("first_at").over(step_window), "created_at"))
        .withColumn("hours", elapsed_time("since", "first_at", HOUR))
        .filter(col("first_at") >= col("since"))
    )
    summary = exact_quantiles(
        wait_times,
        ["product_id", "step_order"],
        "hours",
        median_hours=0.5,
        p90_hours=0.9,
    )
    return summary.withColumnsRenamed({"count": "waits", "mean": "mean_hours"})


def completion_queue(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each cohort's applicants by completion time and label whether they fall within its capacity or target."""
    data = Admissions(spark, source, settings)
    completions = materialize(user_completions(data))
    queue = with_window_measures(
        completions,
        ["product_id"],
        ["completed_at", "user_id"],
        queue_position=row_number(),
    )
    product_plans = data.products.withColumns(
        data.families.first_match("product_name", "capacity", "target_count")
    )
    position = col("queue_position")
    band = (
        when(position <= col("capacity"), "within_capacity")
        .when(position <= col("target_count"), "within_target")
        .when(position > col("target_count"), "beyond_target")
    )
    return lookup_join(queue, product_plans, "product_id", "left").select(
        *queue.columns, band.alias("band")
    )


def completion_survival(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per course family, compute the Kaplan-Meier probability that an application is still unfinished after each day.

    An application that never completes is right-censored at its cohort's closing date or today, whichever is earlier.
    """
    data = Admissions(spark, source, settings)
    products = product_families(data, "apply_end_date").filter(
        all_not_null("apply_end_date")
    )
    applications = lookup_join(
        cohort_applications(data).filter(all_not_null("created_at")),
        products,
        "product_id",
    )
    observation_end = coalesce(
        to_date("completed_at"), least(to_date("apply_end_date"), lit(settings.today))
    )
    completions = completed_applications(data).select("application_id", "completed_at")
    daily_counts = (
        applications.join(completions, "application_id", "left")
        .groupBy(
            "family_code",
            greatest(days_between("created_at", observation_end), lit(0)).alias(
                "day_number"
            ),
        )
        .agg(count("*").alias("leaving"), count("completed_at").alias("completions"))
    )
    family_window = Window.partitionBy("family_code")
    survival_prob = product(1 - col("completions") / col("at_risk")).over(
        family_window.orderBy("day_number")
    )
    return (
        daily_counts.withColumn(
            "at_risk", F.sum("leaving").over(family_window.orderBy(desc("day_number")))
        )
        .filter(col("completions") > 0)
        .select(
            "family_code",
            "day_number",
            "at_risk",
            "completions",
            survival_prob.alias("still_unfinished"),
        )
    )


def _count_users_per_step(data: Admissions) -> DataFrame:
    """Per product_id and step_order, count users who submitted the step (`handed_in`) and who `stopped_here`.

    Each user's step orders are shuffled as bitmasks, one per block of 64 orders, rather than as one row per step.
    """
    merged_mask = bit_or("orders").alias("orders")
    last_block = F.max("block").over(Window.partitionBy("product_id", "user_id"))
    mask_counts = (
        product_step_submissions(data)
        .select(
            *_APPLICATION_KEYS,
            block_index("step_order").alias("block"),
            bit_mask("step_order").alias("orders"),
        )
        .groupBy(*_APPLICATION_KEYS, "block")
        .agg(merged_mask)
        .join(cohort_applications(data), _APPLICATION_KEYS)
        .groupBy("product_id", "user_id", "block")
        .agg(merged_mask)
        .withColumn("is_last_block", col("block") == last_block)
        .groupBy("product_id", "block", "orders", "is_last_block")
        .agg(count("*").alias("people"))
    )
    steps = step_orders(data).withColumn("block", block_index("step_order"))
    shifted_mask = expr("shiftrightunsigned(orders, step_order & 63)")
    stopped_count = when(col("is_last_block") & (shifted_mask == 1), col("people"))
    return (
        lookup_join(mask_counts, steps, ["product_id", "block"])
        .filter(shifted_mask.bitwiseAND(1) == 1)
        .groupBy("product_id", "step_order")
        .agg(
            F.sum("people").alias("handed_in"),
            F.sum(stopped_count).alias("stopped_here"),
        )
    )


def _get_last_stage_passed(
    pending: DataFrame, submissions: DataFrame, steps: DataFrame
) -> DataFrame:
    """Return the product_id and last stage passed for each application that passes at least one stage.

    Greedily taking the earliest eligible submission at each stage is optimal. Each iteration aggregates every stage
    to its first and last eligible submission, and advances through the first submissions while they are in order.
    The few applications that then need a resubmission go through another iteration, which resumes at that stage and
    ignores submissions made too early. Their eligible submissions are materialized, so the full table is scanned at
    most twice. An application's raw submissions are never collected into a single partition.
    """
    stage_window = Window.partitionBy("application_id").orderBy("stage")
    is_in_time_range = col("handed_in_at").between(col("not_before"), col("deadline"))
    is_eligible = is_in_time_range & (col("stage") >= col("next_stage"))

    def filter_eligible(applications: DataFrame, candidates: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(candidates, applications, "application_id"),
            steps,
            ["step_id", "product_id"],
        ).filter(is_eligible)

    last_stages, eligible, candidates = (
        [],
        filter_eligible(pending, submissions),
        submissions,
    )
    while True:
        stage_bounds = (
            eligible.groupBy(*_APPLICATION_KEYS, "next_stage", "deadline", "stage")
            .agg(
                F.min("handed_in_at").alias("first_at"),
                F.max("handed_in_at").alias("last_at"),
            )
            .withColumn(
                "not_before", coalesce(lag("first_at").over(stage_window), "first_at")
            )
            .withColumn(
                "none_skipped",
                F.row_number().over(stage_window)
                == col("stage") - col("next_stage") + 1,
            )
        )
        is_out_of_order = col("first_at") < col("not_before")
        in_order_so_far = (
            count_if(is_out_of_order).over(
                stage_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            == 0
        )
        progress = materialize(
            stage_bounds.withColumn("in_order_so_far", in_order_so_far)
            .filter(
                col("none_skipped")
                & col("in_order_so_far")
                & (col("last_at") >= col("not_before"))
            )
            .groupBy(*_APPLICATION_KEYS, "deadline")
            .agg(
                F.max("stage").alias("stage"),
                F.max(when(is_out_of_order, col("not_before"))).alias("not_before"),
            )
        )
        last_stages.append(
            progress.filter(col("not_before").isNull()).select("product_id", "stage")
        )
        pending = progress.filter(all_not_null("not_before")).withColumnRenamed(
            "stage", "next_stage"
        )
        if pending.isEmpty():
            release_materialized(eligible)
            return reduce(DataFrame.union, last_stages)
        remaining = materialize(filter_eligible(materialize(pending), candidates))
        release_materialized(eligible)
        eligible, candidates = remaining, remaining.select(submissions.columns)
