"""Jobs that write the report to an outbox table for a chat client to deliver. This module makes no network calls."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit

from intakeboard.functions.messages import chat_payload
from intakeboard.jobs.daily import MESSAGES, daily_admissions_report
from intakeboard.operators.ordering import with_window_measures, row_number
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Source
from intakeboard.sources.folders import materialize, create_scratch_folder
from intakeboard.sources.schemas import BIGINT, DATE, INT, TEXT, columns
from intakeboard.sources.tables import DailyTable, StoredTable

OUTBOX_SCHEMA = columns(
    report_date=DATE, position=BIGINT, attempt=INT, subject=TEXT, payload=TEXT
)


def append_to_outbox(
    spark: SparkSession, destination: str, day: date, up_to_position: int | None = None
) -> None:
    """Append the day's stored messages that are not yet in the outbox, as JSON payloads. The outbox is append-only.

    Messages are matched on subject, so none is lost or duplicated if the report was rerun and renumbered between
    attempts. New messages are numbered after the outbox's last position, in report order. `up_to_position` defers
    the report's later messages to another attempt.
    """
    outbox = _outbox_table(spark, destination)
    existing_df = outbox.read().filter(col("report_date") == day)
    last_attempt, last_position = existing_df.agg(
        F.max("attempt"), F.max("position")
    ).first()
    messages_df = DailyTable(spark, f"{destination}/{MESSAGES}").read(day)
    if up_to_position is not None:
        messages_df = messages_df.filter(col("position") <= up_to_position)
    pending_df = materialize(messages_df.join(existing_df, "subject", "left_anti"))
    if not pending_df.isEmpty():
        numbered_df = with_window_measures(
            pending_df, ["report_date"], ["position"], number=row_number()
        )
        position = col("number") + (last_position or 0)
        attempt = lit((last_attempt or 0) + 1)
        new_rows_df = numbered_df.withColumns(
            {"position": position, "attempt": attempt, "payload": chat_payload()}
        )
        outbox.append(new_rows_df.select(OUTBOX_SCHEMA.fieldNames()))


def read_outbox(spark: SparkSession, destination: str) -> DataFrame:
    """Read the outbox, parsing each message's text from its JSON payload."""
    message_text = from_json("payload", columns(text=TEXT))["text"].alias(
        "message_text"
    )
    return (
        _outbox_table(spark, destination)
        .read()
        .select("report_date", "position", "attempt", message_text, "payload")
    )


def report_to_outbox(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append the day's report to the outbox, generating the report first if needed, and return the outbox.

    After a failure, rerunning appends only the messages that are still missing.
    """
    destination = destination or create_scratch_folder(spark, "outbox")
    if settings.today not in DailyTable(spark, f"{destination}/{MESSAGES}").dates():
        daily_admissions_report(spark, source, destination, settings)
    append_to_outbox(spark, destination, settings.today)
    return read_outbox(spark, destination)


def _outbox_table(spark: SparkSession, destination: str) -> StoredTable:
    return StoredTable(spark, f"{destination}/outbox", schema=OUTBOX_SCHEMA)
