"""Match each cohort to its previous intake. The intake number in the name is the only link between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, when

from intakeboard.functions.grading import percent
from intakeboard.functions.names import parse_intake_number, replace_intake_number
from intakeboard.functions.rules import is_not_cancelled, is_submitted
from intakeboard.operators.applicants import cohort_applications
from intakeboard.operators.joins import count_distinct_users, lookup_join
from intakeboard.operators.progress import step_ranges
from intakeboard.sources.admissions import Admissions


def with_predecessor(cohorts: DataFrame, data: Admissions) -> DataFrame:
    """Add stride, prev_name, prev_product_id and prev_status, derived from cohort_name.

    prev_status is 'unparsed' unless the name contains exactly one number, 'first' for intake 1, and otherwise 'found'
    or 'missing'. With `use_stride` enabled, the intake number is decremented by the family's stride instead of 1,
    which skips intakes that open together.
    """
    stride = lit(1)
    if data.settings.use_stride:
        stride = coalesce(
            data.families.first_match("cohort_name", "stride")["stride"], stride
        )
    intake_number = col("intake")
    prev_name = when(
        intake_number != 1,
        replace_intake_number("cohort_name", intake_number - col("stride")),
    )
    prev_status = (
        when(intake_number.isNull(), "unparsed")
        .when(intake_number == 1, "first")
        .when(col("prev_product_id").isNull(), "missing")
        .otherwise("found")
    )
    with_intake = cohorts.withColumns(
        {"intake": parse_intake_number("cohort_name"), "stride": stride}
    )
    joined = _join_predecessor_id(
        with_intake.withColumn("prev_name", prev_name), data, "left"
    )
    return joined.withColumn("prev_status", prev_status).drop("intake")


def catalogue_predecessors(data: Admissions) -> DataFrame:
    """Return product_id and prev_product_id for products whose catalogue name resolves to a previous intake."""
    with_intake = data.products.withColumn(
        "intake", parse_intake_number("product_name")
    ).filter(col("intake") > 1)
    with_prev_name = with_intake.select(
        "product_id",
        replace_intake_number("product_name", col("intake") - 1).alias("prev_name"),
    )
    return _join_predecessor_id(with_prev_name, data, "inner").select(
        "product_id", "prev_product_id"
    )


def final_count_conditions() -> dict[str, Column]:
    """Return the conditions for counting a user in a predecessor cohort's final counts.

    Final counts are not comparable with those of an open cohort: no cutoff applies, cancelled and repeat applications
    are excluded, and a submitted application with any step counts as completed.
    """
    return {
        "prev_started": is_not_cancelled(),
        "prev_completed": is_submitted() & col("has_step"),
    }


def final_counts(data: Admissions) -> DataFrame:
    applications = (
        cohort_applications(data)
        .filter(is_not_cancelled())
        .join(step_ranges(data), "application_id", "left")
    )
    return count_distinct_users(
        applications, ["product_id"], **final_count_conditions()
    )


def with_predecessor_metrics(cohorts: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the final counts and conversion rate of each cohort's predecessor, or nulls if it has none."""
    count_columns = ["prev_started", "prev_completed"]
    counts = counts.select(col("product_id").alias("prev_product_id"), *count_columns)
    has_predecessor = col("prev_product_id").isNotNull()
    return (
        lookup_join(cohorts, counts, "prev_product_id", "left")
        .withColumns(
            {
                name: when(has_predecessor, coalesce(name, lit(0)))
                for name in count_columns
            }
        )
        .withColumn("prev_conversion_pct", percent("prev_completed", "prev_started"))
    )


def _join_predecessor_id(rows: DataFrame, data: Admissions, how: str) -> DataFrame:
    """Add prev_product_id, the lowest ID among products whose name matches prev_name case-insensitively."""
    catalogue = data.products.groupBy(lower("product_name").alias("name_key")).agg(
        F.min("product_id").alias("prev_product_id")
    )
    return lookup_join(
        rows.withColumn("name_key", lower("prev_name")), catalogue, "name_key", how
    ).drop("name_key")
