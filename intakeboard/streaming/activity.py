"""Deduplication and sessionization of the raw activity feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lag, when

from intakeboard.functions.rules import null_to_false, all_not_null
from intakeboard.functions.times import epoch_minutes, timestamp_ntz_lit
from intakeboard.operators.joins import lookup_join
from intakeboard.sources.admissions import Admissions
from intakeboard.sources.folders import materialize
from intakeboard.sources.id_sets import IdSet
from intakeboard.sources.schemas import BIGINT, TIME, columns
from intakeboard.sources.tables import StoredTable
from intakeboard.streaming.feeds import (
    process_available_batches,
    deduplicate_across_batches,
    read_feed,
)

SESSION_GAP_MINUTES = 30


def keep_unique_submissions(
    data: Admissions, feeds: str, destination: str
) -> DataFrame:
    """Deduplicate step submissions, regardless of how often or how late they are delivered.

    The output table doubles as the deduplication state. Duplicates share a timestamp, so each batch is compared only
    with stored rows in its own time range, letting Parquet skip older files. Rows with nulls go to a rejects table.
    """
    spark = data.spark
    job_dir = f"{destination}/unique_submissions"
    stream = read_feed(spark, feeds, "application_step_submission")
    result_table = StoredTable(spark, f"{job_dir}/result", schema=stream.schema)
    rejects_table = StoredTable(spark, f"{job_dir}/rejects")

    def process_batch(submissions: DataFrame, batch_id: int) -> None:
        is_valid = all_not_null(*submissions.columns)
        valid_df = submissions.filter(is_valid)
        earliest, latest = valid_df.agg(
            F.min("created_at"), F.max("created_at")
        ).first()
        if earliest is not None:
            existing_df = result_table.read().filter(
                col("created_at").between(
                    timestamp_ntz_lit(earliest), timestamp_ntz_lit(latest)
                )
            )
            result_table.append(
                valid_df.distinct().join(existing_df, valid_df.columns, "left_anti"),
                batch_id,
            )
        rejects_table.append(submissions.filter(~is_valid), batch_id)

    process_available_batches(stream, job_dir, process_batch)
    return result_table.read()


def keep_form_sessions(data: Admissions, feeds: str, destination: str) -> DataFrame:
    """Sessionize each application's form submissions, starting a new session after a gap of more than 30 minutes.

    The feed is stored pre-aggregated by 30-minute slot and title. Each batch recomputes the sessions that overlap or
    adjoin the time range of an application's new forms, so a late form can extend a session or merge two. The rest of
    the application's history is neither sorted nor rewritten.
    """
    spark = data.spark
    job_dir = f"{destination}/form_sessions"
    slots_table = StoredTable(spark, f"{job_dir}/slots")
    session_schema = columns(
        application_id=BIGINT,
        session_start=TIME,
        session_end=TIME,
        forms=BIGINT,
        titles=BIGINT,
    )
    result_table = StoredTable(
        spark, f"{job_dir}/result", ["application_id", "session_start"], session_schema
    )

    def process_batch(forms: DataFrame, batch_id: int) -> None:
        new_slots = slots_table.append(
            _summarize_slots(
                deduplicate_across_batches(forms, "form_id", job_dir, batch_id)
            ),
            batch_id,
        )
        if not result_table.exists():
            result_table.upsert(_sessionize(new_slots), batch_id)
            return
        affected_ids = IdSet(new_slots, "application_id")
        time_ranges = new_slots.select("application_id", "first_at", "last_at")
        stale_sessions = materialize(
            lookup_join(
                result_table.read(affected_ids),
                _get_time_bounds(time_ranges),
                "application_id",
            )
            .filter(col("session_start") - _session_gap_interval() <= col("until"))
            .filter(col("session_end") + _session_gap_interval() >= col("since"))
            .select("application_id", "session_start", "session_end")
        )
        previous_slots = lookup_join(
            slots_table.read_before(batch_id, affected_ids),
            _get_time_bounds(stale_sessions.toDF(*time_ranges.columns)),
            "application_id",
        )
        affected_slots = previous_slots.filter(
            col("first_at").between(col("since"), col("until"))
        )
        result_table.upsert(
            _sessionize(new_slots.union(affected_slots.select(new_slots.columns))),
            batch_id,
            drop=stale_sessions,
        )

    process_available_batches(
        read_feed(spark, feeds, "application_form_submission"), job_dir, process_batch
    )
    return result_table.read()


def _session_gap_interval() -> Column:
    return expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")


def _get_time_bounds(time_ranges: DataFrame) -> DataFrame:
    return time_ranges.groupBy("application_id").agg(
        F.min("first_at").alias("since"), F.max("last_at").alias("until")
    )


def _summarize_slots(forms: DataFrame) -> DataFrame:
    slot = floor(epoch_minutes("submitted_at") / SESSION_GAP_MINUTES).alias("slot")
    valid_forms = forms.filter(all_not_null("application_id", "submitted_at"))
    return valid_forms.groupBy("application_id", slot, "title").agg(
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
        count("*").alias("forms"),
    )


def _sessionize(slot_summaries: DataFrame) -> DataFrame:
    """Merge slot summaries into sessions. A slot is no longer than the session gap, so it never spans two sessions.

    A title counts towards a session's distinct titles unless its previous occurrence is in the same session. Titles
    are aggregated away once that occurrence is known, so both window partitions are bounded by the number of time
    slots rather than by an application's event volume.
    """
    title_window = Window.partitionBy("application_id", "title").orderBy("slot")
    application_window = Window.partitionBy("application_id").orderBy("first_at")
    gap = col("first_at") - F.max("last_at").over(
        application_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = ~null_to_false(gap <= _session_gap_interval())
    is_repeated_title = col("previous_use") >= col("first_slot")
    return (
        slot_summaries.withColumn("previous_use", lag("slot").over(title_window))
        .groupBy("application_id", "slot", "previous_use")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("forms").alias("forms"),
            count("title").alias("titles"),
        )
        .withColumn("first_slot", when(is_session_start, col("slot")))
        .withColumn("first_slot", F.max("first_slot").over(application_window))
        .groupBy("application_id", "first_slot")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("forms").alias("forms"),
            F.sum(when(is_repeated_title, 0).otherwise(col("titles"))).alias("titles"),
        )
        .drop("first_slot")
    )
