"""Data quality checks for source table errors that would silently distort the report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from intakeboard.functions.rules import (
    APPLYING,
    CANCELLED,
    SUBMITTED,
    null_to_false,
    all_not_null,
    normalized_status,
)
from intakeboard.functions.times import timestamp_ntz_lit
from intakeboard.operators.joins import lookup_join
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize, create_scratch_folder
from intakeboard.sources.id_sets import IdSet
from intakeboard.sources.schemas import OPERATIONAL_TABLES
from intakeboard.sources.tables import StoredTable


def source_validation(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate the schemas, then write failure counts for referential integrity, completeness and uniqueness checks."""
    data = Admissions(spark, source, settings).checked(*OPERATIONAL_TABLES)
    id_sets = {
        "user_id": IdSet(data.users, "user_id"),
        "product_id": IdSet(data.products, "product_id"),
        "application_id": IdSet(data.applications, "application_id"),
        "step_id": IdSet(data.steps, "step_id"),
    }
    row_count = col("count")

    def count_failures(is_valid: Column) -> Column:
        return when(~null_to_false(is_valid), row_count)

    def run_checks(
        df: DataFrame, foreign_keys: dict[str, str], **failure_counts: Column
    ) -> DataFrame:
        """Run all checks for one table in a single aggregation. Each input row represents `count` source rows."""
        for check_name, key in foreign_keys.items():
            df = id_sets[key].flag(df, check_name)
            failure_counts[check_name] = count_failures(col(check_name))
        checks = (
            struct(
                lit(check_name).alias("check_name"),
                _sum_or_zero(row_count, "rows_checked"),
                _sum_or_zero(failure_count, "rows_failed"),
            )
            for check_name, failure_count in failure_counts.items()
        )
        return df.agg(array(*checks).alias("checks")).select(inline("checks"))

    ungrouped_dfs = data.users, data.applications, data.forms
    users, applications, forms = (
        df.withColumn("count", lit(1)) for df in ungrouped_dfs
    )
    has_valid_dates = (col("apply_start_date") <= col("apply_end_date")) & isnotnull(
        "service_start_date"
    )
    products_by_name = data.products.groupBy(lower("product_name").alias("name"))
    check_results = [
        run_checks(
            users, {}, user_fields=count_failures(all_not_null("user_role", "email"))
        ),
        run_checks(
            products_by_name.agg(
                F.count("*").alias("count"),
                count_if(~null_to_false(has_valid_dates)).alias("undated"),
            ),
            {},
            product_dates=col("undated"),
            product_names=count_failures(all_not_null("name") & (row_count == 1)),
        ),
        run_checks(
            applications,
            {"application_user": "user_id", "application_product": "product_id"},
            application_status=count_failures(
                normalized_status().isin(APPLYING, SUBMITTED, CANCELLED)
            ),
        ),
        run_checks(
            data.steps.groupBy("product_id", "step_order").count(),
            {"step_product": "product_id"},
            step_orders=count_failures(
                all_not_null("step_order") & ((row_count == 1) | isnull("product_id"))
            ),
        ),
        run_checks(
            data.submissions.groupBy(data.submissions.columns).count(),
            {"submission_application": "application_id", "submission_step": "step_id"},
            submission_copies=row_count - 1,
        ),
        run_checks(forms, {"form_application": "application_id"}),
    ]
    table = StoredTable(
        spark, f"{destination or create_scratch_folder(spark, 'audit')}/source_audit"
    )
    return table.replace(reduce(DataFrame.union, check_results))


def step_submission_quarantine(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deduplicate step submissions and split them into a clean table and a quarantine table with rejection reasons.

    Returns the union of both tables. `copies` is the number of source rows that each row represents.
    """
    destination = destination or create_scratch_folder(spark, "quarantine")
    data = Admissions(spark, source, settings).checked(
        "application", "application_step", "application_step_submission"
    )
    submission_columns = data.submissions.columns
    deduplicated = data.submissions.groupBy(submission_columns).agg(
        F.count("*").alias("copies")
    )
    applications = data.applications.select(
        "application_id", struct("product_id", "created_at").alias("application")
    )
    steps = data.steps.select("step_id", struct("product_id").alias("step"))
    verdict = (
        when(
            isnull("application_id") | isnull("step_id") | isnull("created_at"),
            "incomplete",
        )
        .when(isnull("application"), "unknown_application")
        .when(isnull("step"), "unknown_step")
        .when(col("step.product_id") != col("application.product_id"), "foreign_step")
        .when(col("created_at") < col("application.created_at"), "before_application")
        .when(col("created_at") > timestamp_ntz_lit(settings.as_of), "future")
        .otherwise("clean")
    )
    enriched = lookup_join(
        lookup_join(deduplicated, applications, "application_id", "left"),
        steps,
        "step_id",
        "left",
    )
    validated = materialize(
        enriched.select(*submission_columns, "copies", verdict.alias("verdict"))
    )
    is_clean = col("verdict") == "clean"
    clean = StoredTable(spark, f"{destination}/clean_submissions").replace(
        validated.filter(is_clean)
    )
    return clean.union(
        StoredTable(spark, f"{destination}/quarantined_submissions").replace(
            validated.filter(~is_clean)
        )
    )


def _sum_or_zero(count: Column, name: str) -> Column:
    return coalesce(F.sum(count), lit(0)).alias(name)
