"""Daily report and scorecard history jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from intakeboard.operators.feed import report_messages
from intakeboard.operators.scorecard import build_scorecards
from intakeboard.operators.statuses import snapshot_at_cutoff
from intakeboard.settings import DEFAULT_SETTINGS, Settings, StallRule
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize, create_scratch_folder
from intakeboard.sources.schemas import REPORT_TABLES
from intakeboard.sources.tables import DailyTable

SCORECARDS = "scorecards"
MESSAGES = "messages"
SNAPSHOTS = "snapshots"
NIGHT_EDITION = "night_edition"
DOCUMENTED_RULES = "documented_rules"
DAYS_PER_BATCH = 7
HISTORY_COLUMNS = [
    "report_date",
    "product_id",
    "cohort_name",
    "started",
    "started_delta",
    "completed",
    "completed_delta",
    "cancelled",
    "stalled",
    "conversion_pct",
    "target_light",
]


def daily_admissions_report(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the full daily job: write the day's scorecard and ordered chat messages, and return the messages.

    A rerun overwrites only that date's partition in both tables. `as_of` overrides `settings.as_of`.
    """
    destination = destination or create_scratch_folder(spark, "report")
    data = Admissions(
        spark, source, replace(settings, as_of=as_of or settings.as_of)
    ).checked(*REPORT_TABLES)
    messages_df = report_messages(_store_scorecard(data, destination), data)
    return (
        DailyTable(spark, f"{destination}/{MESSAGES}")
        .replace(data.settings.today, messages_df)
        .drop("subject")
    )


def report_with_header(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    local_time: time = time(0, 30),
) -> DataFrame:
    """Run the nightly report: the daily job just after local midnight, with a header message showing the local hour.

    Cohorts whose last day has just ended in local time are excluded. The report date and cutoffs still use the UTC day.
    Output goes to a separate subfolder, so the morning report and the history are not overwritten.
    """
    utc_time = (
        datetime.combine(settings.today, local_time)
        - timedelta(hours=settings.utc_offset_hours)
    ).time()
    as_of = datetime.combine(settings.today, utc_time)
    output_folder = destination and f"{destination}/{NIGHT_EDITION}"
    return daily_admissions_report(
        spark, source, output_folder, replace(settings, header=True), as_of
    )


def daily_scorecard(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write all metrics for the day's report, one row per recruiting cohort, without rendering messages."""
    data = Admissions(spark, source, settings).checked(*REPORT_TABLES)
    return _store_scorecard(
        data, destination or create_scratch_folder(spark, "scorecard")
    ).drop("report_date")


def scorecard_documented_rules(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the scorecard with both optional rules enabled: the stricter stall rule and the intake stride.

    With the stride, parallel intakes skip each other when looking up the previous intake. Output goes to a separate
    subfolder, so it can be compared with the default scorecard before the settings are changed permanently.
    """
    strict_settings = replace(
        settings, stall_rule=StallRule.DOCUMENTED, use_stride=True
    )
    return daily_scorecard(
        spark,
        source,
        destination and f"{destination}/{DOCUMENTED_RULES}",
        strict_settings,
    )


def point_in_time_scorecard(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    report_date: date | None = None,
) -> DataFrame:
    """Write the scorecard for a past date (default: 14 days ago) as of that day's cutoff.

    Unlike the daily run history, it excludes later activity and reads statuses from the status log.
    Snapshots are stored in a separate table, where a rerun overwrites that date's partition.
    """
    snapshot_settings = settings.on(report_date or settings.today - timedelta(days=14))
    data = Admissions(spark, source, snapshot_settings).checked(
        *REPORT_TABLES, "application_status_log"
    )
    snapshot_table = DailyTable(
        spark, f"{destination or create_scratch_folder(spark, 'snapshot')}/{SNAPSHOTS}"
    )
    return snapshot_table.replace(
        snapshot_settings.today, build_scorecards(snapshot_at_cutoff(data))
    )


def catch_up_scorecards(
    data: Admissions,
    destination: str,
    first_day: date,
    last_day: date,
    redo: bool = False,
) -> list[date]:
    """Backfill scorecards for the missing dates in a range, or for all dates in the range if `redo` is set.

    Each date is committed separately, so after a failure the same call resumes with the dates still missing. Returns
    the dates written.
    """
    history_table = DailyTable(data.spark, f"{destination}/{SCORECARDS}")
    completed_dates = set() if redo else set(history_table.dates())
    requested_dates = (
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    )
    pending_dates = [day for day in requested_dates if day not in completed_dates]
    for start in range(0, len(pending_dates), DAYS_PER_BATCH):
        batch_dates = pending_dates[start : start + DAYS_PER_BATCH]
        scorecards_df = (
            materialize(build_scorecards(data, batch_dates))
            if len(batch_dates) > 1
            else build_scorecards(data, batch_dates)
        )
        for day in batch_dates:
            history_table.replace(day, scorecards_df)
    return pending_dates


def scorecard_history_upsert(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    first_day: date | None = None,
    last_day: date | None = None,
    redo: bool = False,
) -> DataFrame:
    """Backfill the scorecard history for a date range (default: the last seven days) and return its key metrics.

    Dates already stored are skipped. With `redo` they are recomputed to pick up late-arriving rows.
    """
    destination = destination or create_scratch_folder(spark, "history")
    data = Admissions(spark, source, settings).checked(*REPORT_TABLES)
    last_day = last_day or settings.today
    catch_up_scorecards(
        data, destination, first_day or last_day - timedelta(days=6), last_day, redo
    )
    return (
        DailyTable(spark, f"{destination}/{SCORECARDS}").read().select(HISTORY_COLUMNS)
    )


def _store_scorecard(data: Admissions, destination: str) -> DataFrame:
    return DailyTable(data.spark, f"{destination}/{SCORECARDS}").replace(
        data.settings.today, build_scorecards(data)
    )
