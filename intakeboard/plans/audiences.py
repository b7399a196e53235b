"""Audience overlap queries for cohorts that compete for the same applicants and so cannot all reach their targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    least,
    sequence,
    struct,
    to_date,
    unix_date,
)

from intakeboard.functions.grading import percent
from intakeboard.functions.rules import is_not_cancelled, is_submitted
from intakeboard.functions.times import timestamp_ntz_lit
from intakeboard.operators.applicants import cohort_applications
from intakeboard.operators.cohorts import reported_cohorts
from intakeboard.operators.graphs import (
    connected_components,
    salted_join,
    find_co_occurring_products,
)
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.progress import user_completions
from intakeboard.operators.scope import filter_by_cohorts_and_applications
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize

_PERIOD_DAYS = 14


def competing_cohorts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cohort pairs that have overlapping application windows and share non-cancelled applicants.

    Two windows overlap when the later one opens inside the earlier one. The self-join is therefore keyed on the user
    and the 14-day bin in which the later window opens, which avoids comparing cohorts that are months apart.
    """
    data = Admissions(spark, source, settings)
    application_windows = data.products.select(
        "product_id", "apply_start_date", "apply_end_date"
    ).dropna()
    active_by_user = (
        cohort_applications(data)
        .filter(is_not_cancelled())
        .groupBy("product_id", "user_id")
    )
    members = materialize(
        lookup_join(
            active_by_user.agg(bool_or(is_submitted()).alias("submitted")),
            application_windows,
            "product_id",
        )
    )
    user_stats = members.groupBy("user_id").agg(
        count("*").alias("cohorts"), F.max("apply_start_date").alias("last_opening")
    )
    multi_cohort_members = lookup_join(
        members, user_stats.filter(col("cohorts") > 1), "user_id"
    )

    cohort = struct("apply_start_date", "product_id", "apply_end_date", "submitted")
    periods = sequence(
        _period_index("apply_start_date"),
        _period_index(least("apply_end_date", "last_opening")),
    )
    earlier = multi_cohort_members.filter(
        col("apply_start_date") <= col("apply_end_date")
    ).select(
        "user_id", "cohorts", cohort.alias("earlier"), explode(periods).alias("period")
    )
    later = multi_cohort_members.select(
        "user_id",
        "cohorts",
        cohort.alias("later"),
        _period_index("apply_start_date").alias("period"),
    )
    id_cols = ["earlier.product_id", "later.product_id"]
    pairs = (
        salted_join(
            earlier, later, ["user_id", "period"], "cohorts", "later.product_id"
        )
        .filter(col("earlier") < col("later"))
        .filter(col("later.apply_start_date") <= col("earlier.apply_end_date"))
        .filter(col("earlier.apply_start_date") <= col("later.apply_end_date"))
        .groupBy(
            least(*id_cols).alias("product_id"),
            greatest(*id_cols).alias("other_product_id"),
        )
        .agg(
            count("*").alias("shared_users"),
            count_if(col("earlier.submitted") & col("later.submitted")).alias(
                "submitted_both"
            ),
        )
    )
    sizes = members.groupBy("product_id").agg(count("*").alias("size"))
    pairs_with_sizes = lookup_join(
        lookup_join(pairs, sizes, "product_id"),
        sizes.toDF("other_product_id", "other_size"),
        "other_product_id",
    )
    union_size = col("size") + col("other_size") - col("shared_users")
    return pairs_with_sizes.select(
        *pairs.columns, (col("shared_users") / union_size).alias("jaccard")
    )


def exclusive_completions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count completions per reported cohort, adjusted for users who completed applications to several cohorts.

    The report counts a user in every cohort they completed, although they can attend only one. `exclusive` counts
    users who completed no other reported cohort, and `expected` splits each user equally across their cohorts.
    """
    data = Admissions(spark, source, settings)
    plan_cols = data.families.first_match("cohort_name", "capacity")
    cohorts = materialize(
        reported_cohorts(data).withColumns(plan_cols).select("product_id", "capacity")
    )
    completions = user_completions(
        filter_by_cohorts_and_applications(data, cohorts, is_submitted())
    )
    completed_before_cutoff = materialize(
        completions.filter(col("completed_at") < timestamp_ntz_lit(settings.cutoff()))
    )
    cohorts_per_user = completed_before_cutoff.groupBy("user_id").agg(
        count("*").alias("choices")
    )
    completion_counts = (
        lookup_join(completed_before_cutoff, cohorts_per_user, "user_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("completed"),
            count_if(col("choices") == 1).alias("exclusive"),
            F.sum(1 / col("choices")).alias("expected"),
        )
    )
    return (
        cohorts.join(completion_counts, "product_id", "left")
        .fillna(0, ["completed", "exclusive", "expected"])
        .withColumn("exclusive_fill_pct", percent("exclusive", "capacity"))
    )


def cohort_audience_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each product to an audience group: a connected component of cohorts linked by two or more shared users."""
    data = Admissions(spark, source, settings)
    products = data.products.select("product_id")
    product_users = cohort_applications(data).select("product_id", "user_id").distinct()
    members = materialize(
        lookup_join(product_users, products, "product_id", "left_semi")
    )
    edges = find_co_occurring_products(members)

    components = connected_components(materialize(edges.spanning)).toDF(
        "product_id", "root"
    )
    group_id = coalesce("root", "product_id").alias("group_id")
    product_groups = products.join(components, "product_id", "left").select(
        "product_id", group_id
    )
    product_counts = product_groups.groupBy("group_id").agg(
        count("*").alias("group_products")
    )
    user_counts = (
        lookup_join(members, components, "product_id", "left")
        .groupBy(group_id)
        .agg(count_distinct("user_id").alias("group_users"))
    )
    degrees = (
        edges.every.select(explode(array("low", "high")).alias("product_id"))
        .groupBy("product_id")
        .count()
    )
    return (
        lookup_join(
            product_groups,
            product_counts.join(user_counts, "group_id", "left"),
            "group_id",
        )
        .join(degrees.withColumnRenamed("count", "links"), "product_id", "left")
        .fillna(0)
    )


def _period_index(timestamp: Column | str) -> Column:
    return floor(unix_date(to_date(timestamp)) / _PERIOD_DAYS)
