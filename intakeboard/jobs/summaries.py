"""Derived tables that dashboards and analysts read instead of the raw activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    to_date,
)

from intakeboard.functions.rules import normalized_status
from intakeboard.functions.sketches import user_sketch
from intakeboard.functions.times import days_between, to_year_month
from intakeboard.operators.applicants import counted_applications, family_applications
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.progress import (
    get_activity_events,
    max_step_orders,
    add_progress_columns,
)
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import create_scratch_folder
from intakeboard.sources.tables import StoredTable

_ACTIVITY_TABLES = (
    "application",
    "app_user",
    "application_step_submission",
    "application_form_submission",
)


def application_progress(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the fact table of non-staff applications, with their step progress, completion time and latest form."""
    data = Admissions(spark, source, settings).checked(
        *_ACTIVITY_TABLES, "application_step"
    )
    applications = counted_applications(data).drop("product_name", "payment_type")
    facts = add_progress_columns(
        lookup_join(applications, max_step_orders(data), "product_id", "left"), data
    ).select(
        "application_id",
        "user_id",
        "product_id",
        normalized_status().alias("status"),
        "created_at",
        "steps_done",
        "min_step",
        "max_step",
        "completed_at",
        "last_form_id",
        days_between("last_form_at", settings.today).alias("idle_days"),
    )
    return StoredTable(
        spark,
        f"{destination or create_scratch_folder(spark, 'progress')}/application_progress",
    ).replace(facts)


def approx_monthly_reach(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert daily HyperLogLog sketches of active applicants per course family and estimate monthly reach from them.

    Each new sketch is merged with the stored sketch for that day, so the source may be an incremental load and may
    contain late-arriving or previously processed rows.
    """
    data = Admissions(spark, source, settings).checked(
        *_ACTIVITY_TABLES, "product", "course_family"
    )
    key_columns = ["family_code", "activity_date"]
    active_days = (
        get_activity_events(data)
        .select("application_id", to_date("active_at").alias("activity_date"))
        .distinct()
    )
    sketch_table = StoredTable(
        spark,
        f"{destination or create_scratch_folder(spark, 'reach')}/daily_reach",
        key_columns,
    )
    family_activity = active_days.join(family_applications(data), "application_id")
    updates = family_activity.groupBy(key_columns).agg(user_sketch().alias("users"))
    if sketch_table.exists():
        joined = updates.join(
            sketch_table.read().withColumnRenamed("users", "known"), key_columns, "left"
        )
        updates = joined.select(
            *key_columns, coalesce(hll_union("users", "known"), "users").alias("users")
        )
    sketch_table.upsert(updates)
    return reach_from_sketches(sketch_table.read())


def reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Return active days and estimated active users by course family and month, with totals labelled 'ALL'."""
    dimensions = {
        name: coalesce(name, lit("ALL")) for name in ("family_code", "activity_month")
    }
    return (
        sketches.withColumn("activity_month", to_year_month("activity_date"))
        .cube(*dimensions)
        .agg(
            count_distinct("activity_date").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
        )
        .withColumns(dimensions)
    )
