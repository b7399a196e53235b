"""Apply the application table's CDC log. Changes are ordered by change_id; timestamps and arrival order are unreliable."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from intakeboard.functions.rules import normalized_status
from intakeboard.functions.times import timestamp_ntz_lit
from intakeboard.operators.ordering import (
    group_sum,
    last_non_null_before,
    next_row,
    with_window_measures,
    row_number,
)
from intakeboard.sources.folders import materialize
from intakeboard.sources.schemas import SCHEMAS

APPLICATION_COLUMNS = SCHEMAS["application"].fieldNames()


def is_delete() -> Column:
    return col("change_kind") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the row with the highest change_id for each application, with `last_change_id` and a `deleted` flag."""
    row = struct(
        *APPLICATION_COLUMNS[1:],
        col("change_id").alias("last_change_id"),
        is_delete().alias("deleted"),
    )
    latest_changes = changes.groupBy("application_id").agg(
        max_by(row, "change_id").alias("row")
    )
    return latest_changes.select("application_id", "row.*")


def as_initial_state(applications: DataFrame) -> DataFrame:
    """Convert applications to the output schema of `get_latest_changes`, with no changes applied yet."""
    return applications.withColumns(
        {"last_change_id": lit(None).cast("bigint"), "deleted": lit(False)}
    )


def filter_newer_changes(
    latest_changes: DataFrame, current_state: DataFrame
) -> DataFrame:
    """Keep only changes newer than the last one applied to the same application in `current_state`."""
    applied = current_state.select(
        "application_id", col("last_change_id").alias("applied_id")
    ).dropna()
    is_newer = col("applied_id").isNull() | (col("last_change_id") > col("applied_id"))
    return (
        latest_changes.join(applied, "application_id", "left")
        .filter(is_newer)
        .drop("applied_id")
    )


def apply_changes(applications: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge the latest changes into the applications, applying upserts and deletes."""
    unchanged = applications.join(latest_changes, "application_id", "left_anti")
    return unchanged.unionByName(
        latest_changes.filter(~col("deleted")).select(APPLICATION_COLUMNS)
    )


def build_status_history(
    applications: DataFrame, changes: DataFrame, copied_at: datetime
) -> DataFrame:
    """Build each application's status history (SCD type 2) from a table snapshot and the subsequent changes."""
    snapshot_rows = applications.select(
        "application_id",
        lit(None).cast("bigint").alias("change_id"),
        normalized_status().alias("state"),
        timestamp_ntz_lit(copied_at).alias("valid_from"),
    )
    change_rows = changes.select(
        "application_id",
        "change_id",
        when(is_delete(), "deleted").otherwise(normalized_status()).alias("state"),
        col("changed_at").alias("valid_from"),
    )
    changed_ids = changes.select("application_id").distinct()
    key_cols = ["application_id"]
    order_cols = ["change_id"]

    # Snapshot rows have a null change_id, so they sort before all changes.
    versions = with_window_measures(
        snapshot_rows.join(changed_ids, key_cols, "left_semi").union(
            change_rows.distinct()
        ),
        key_cols,
        order_cols,
        sample_from=change_rows,
        version=row_number(),
        all_versions=group_sum(lit(1)),
        prior=last_non_null_before(struct("state")),
    )
    is_period_start = col("prior").isNull() | ~col("prior.state").eqNullSafe(
        col("state")
    )
    period_starts = materialize(versions.filter(is_period_start).drop("prior"))
    periods = with_window_measures(
        period_starts,
        key_cols,
        order_cols,
        period_number=row_number(),
        following=next_row("valid_from", "version"),
    )
    changed_history = periods.select(
        "application_id",
        "period_number",
        "state",
        "valid_from",
        col("following.valid_from").alias("valid_to"),
        (coalesce("following.version", col("all_versions") + 1) - col("version")).alias(
            "versions"
        ),
    )

    one = lit(1).cast("bigint")
    unchanged_history = snapshot_rows.join(
        changed_ids, key_cols, "left_anti"
    ).withColumns({"period_number": one, "versions": one})
    return changed_history.unionByName(
        unchanged_history.drop("change_id"), allowMissingColumns=True
    )
