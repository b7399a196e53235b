"""Fast approximate aggregations using bounded-memory sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
)

from intakeboard.functions.rules import is_cancelled, is_submitted, all_not_null
from intakeboard.functions.sketches import user_sketch
from intakeboard.functions.times import HOUR, elapsed_time
from intakeboard.operators.applicants import cohort_applications
from intakeboard.operators.progress import completed_applications
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source

QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
_SKETCH_MERGERS = 64


def approx_funnel_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the distinct users who applied, submitted and cancelled per cohort, typically to within 1%."""
    user_id = col("user_id")
    user_cols = {
        "users": user_id,
        "submitted_users": when(is_submitted(), user_id),
        "cancelled_users": when(is_cancelled(), user_id),
    }
    estimates = [
        hll_sketch_estimate(user_sketch(user_col)).alias(name)
        for name, user_col in user_cols.items()
    ]
    applications = cohort_applications(Admissions(spark, source, settings))
    return applications.groupBy("product_id").agg(
        count("*").alias("applications"), *estimates
    )


def approx_completion_quantiles(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from application creation to completion per cohort."""
    completions = completed_applications(Admissions(spark, source, settings))
    duration = elapsed_time("created_at", "completed_at", HOUR)
    quantiles = percentile_approx(
        duration, list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        completions.filter(col("completed_at") >= col("created_at"))
        .groupBy("product_id")
        .agg(
            count("*").alias("completions"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_submitters(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    share: float = 0.002,
) -> DataFrame:
    """Find heavy-hitter applications in the form table, such as monitors and save loops, in a single pass.

    The result includes every application with more than `share` of all forms, and none with less than half that share.
    The frequent-items sketch error is at most 3.5 / (items tracked) of the total, regardless of row order.
    """
    max_items_tracked = lit(math.ceil(16 / share))
    top_k = lit(math.ceil(2 / share))
    forms = Admissions(spark, source, settings).forms.filter(
        all_not_null("application_id")
    )
    # Merge the per-task sketches in two stages so that no single task has to read all of them.
    partial_sketches = forms.groupBy(
        pmod(spark_partition_id(), lit(_SKETCH_MERGERS))
    ).agg(
        call_function(
            "approx_top_k_accumulate", col("application_id"), max_items_tracked
        ).alias("sketch"),
        count("*").alias("forms"),
    )
    # Group by a constant key; otherwise Spark also aggregates empty partitions and fails on their empty sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("forms").alias("total_forms"),
    )
    return (
        merged_sketch.select(
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
            "total_forms",
        )
        .toDF("application_id", "forms", "total_forms")
        .filter(col("forms") >= 0.75 * share * col("total_forms"))
    )
