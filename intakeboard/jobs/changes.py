"""Change data capture (CDC) jobs that update lake tables from the change log instead of doing a full reload."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from intakeboard.functions.times import timestamp_ntz_lit
from intakeboard.operators.changes import (
    get_latest_changes,
    filter_newer_changes,
    build_status_history,
    as_initial_state,
)
from intakeboard.operators.scorecard import build_scorecards
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import create_scratch_folder
from intakeboard.sources.schemas import REPORT_TABLES
from intakeboard.sources.tables import StoredTable

REFRESH_COLUMNS = [
    "product_id",
    "cohort_name",
    "remaining_days",
    "started",
    "started_delta",
    "completed",
    "completed_delta",
    "cancelled",
    "stalled",
    "conversion_pct",
    "target_light",
    "prev_started",
    "prev_completed",
]


class ApplicationReplica:
    """Data lake replica of the application table.

    Each row records the change that produced it, and deleted rows are kept as tombstones. Merges are therefore
    idempotent and independent of batching and order: an older change never overwrites or restores a row.
    """

    def __init__(self, applications: DataFrame, destination: str):
        """Open the replica under `destination`, initializing it from `applications` if it does not exist."""
        self._table = StoredTable(
            applications.sparkSession,
            f"{destination}/application_copy",
            key=["application_id"],
        )
        if not self._table.exists():
            self._table.replace(as_initial_state(applications))

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert a batch of changes, writing only the affected rows."""
        self._table.upsert(
            filter_newer_changes(get_latest_changes(changes_df), self._table.read())
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(~col("deleted")).drop("deleted")


def application_change_merge(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Merge the change log's inserts, updates and deletes into the application replica and return its rows."""
    data = Admissions(spark, source, settings).checked(
        "application", "application_change"
    )
    replica = ApplicationReplica(
        data.applications, destination or create_scratch_folder(spark, "merge")
    )
    replica.merge(data.changes)
    return replica.read()


def application_status_history(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each application's status history (SCD Type 2), starting from the snapshot taken at `as_of`.

    Timestamps come from the writers' clocks and are not corrected for skew, so a period may end before it starts.
    """
    data = Admissions(spark, source, settings).checked(
        "application", "application_change"
    )
    history_table = StoredTable(
        spark,
        f"{destination or create_scratch_folder(spark, 'history')}/status_history",
    )
    return history_table.replace(
        build_status_history(data.applications, data.changes, copied_at=settings.as_of)
    )


def next_day_scorecard_refresh(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh the stored scorecard from the change log for the day after `as_of` and return its key metrics.

    If no scorecard exists, the one for `as_of` is written first. The merge and the refresh are both idempotent, so a
    run that fails at any point can be restarted. The job maintains its own application replica and raises an error
    if asked to refresh for a time before that replica's watermark.
    """
    destination = destination or create_scratch_folder(spark, "refresh")
    data = Admissions(spark, source, settings).checked(
        *REPORT_TABLES, "application_change"
    )
    scorecard_table = StoredTable(
        spark, f"{destination}/current_scorecard", key=["product_id"]
    )
    if not scorecard_table.exists():
        scorecard_table.replace(build_scorecards(data))

    next_day_settings = settings.on(settings.today + timedelta(days=1))
    _advance_watermark(
        StoredTable(spark, f"{destination}/refresh/horizon"), next_day_settings.as_of
    )
    replica = ApplicationReplica(data.applications, f"{destination}/refresh")
    replica.merge(
        data.changes.filter(
            col("changed_at") < timestamp_ntz_lit(next_day_settings.as_of)
        )
    )
    refreshed_df = build_scorecards(
        data.using(next_day_settings, application=replica.read())
    )
    scorecard_table.upsert(refreshed_df, drop=scorecard_table.read())
    return scorecard_table.read().select(REFRESH_COLUMNS)


def _advance_watermark(watermark_table: StoredTable, new_watermark: datetime) -> None:
    """Record up to which time changes may have been merged."""
    if (
        watermark_table.exists()
        and (watermark := watermark_table.read().first()[0]) > new_watermark
    ):
        raise ValueError(
            f"Changes up to {watermark} have been merged, so the scorecard cannot be refreshed for {new_watermark}"
        )
    watermark_table.replace(
        watermark_table.spark.range(1, numPartitions=1).select(
            timestamp_ntz_lit(new_watermark).alias("merged_before")
        )
    )
