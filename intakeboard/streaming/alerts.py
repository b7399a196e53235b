"""Alerts for the admissions team. Late-arriving rows correct or retract previously raised alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType

from intakeboard.functions.grading import red_below
from intakeboard.functions.rules import null_to_false, all_not_null
from intakeboard.functions.times import hours_interval, timestamp_ntz_lit
from intakeboard.operators.applicants import counted_applications
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.ordering import with_window_measures, row_number
from intakeboard.operators.progress import user_completions
from intakeboard.operators.stalls import collect_form_dates, build_inactivity_periods
from intakeboard.settings import Bands
from intakeboard.sources.admissions import Admissions
from intakeboard.sources.folders import materialize
from intakeboard.sources.id_sets import IdSet
from intakeboard.sources.schemas import BIGINT, DATE, TEXT, TIME, columns
from intakeboard.sources.tables import StoredTable
from intakeboard.streaming.feeds import (
    process_available_batches,
    deduplicate_across_batches,
    filter_unseen_references,
    read_feed,
    read_feeds,
    select_feed_rows,
)

QUEUE_FRONT_SCHEMA = columns(
    product_id=BIGINT, user_id=BIGINT, completed_at=TIME, place=BIGINT
)
MILESTONE_SCHEMA = columns(
    product_id=BIGINT, milestone=TEXT, needed=BIGINT, reached_at=TIME
)
INACTIVITY_PERIOD_SCHEMA = columns(last_active_date=DATE, resumed_date=DATE)
INACTIVITY_STATE_SCHEMA = columns(
    application_id=BIGINT,
    dates=ArrayType(DATE),
    alerts=ArrayType(INACTIVITY_PERIOD_SCHEMA),
)
FIRST_STEP_SCHEMA = columns(
    application_id=BIGINT, product_id=BIGINT, created_at=TIME, first_step_at=TIME
)
UNMATCHED_STEP_SCHEMA = columns(application_id=BIGINT, handed_in_at=TIME)


def keep_light_changes(data: Admissions, feeds: str, destination: str) -> DataFrame:
    """Track when each cohort's target and capacity indicators turn yellow and green as completions arrive.

    A completion time can only move earlier, so a user ranked beyond the highest milestone threshold cannot affect the
    result unless an earlier submission arrives for them. The state therefore holds only each cohort's first N
    completions, where N is that threshold.
    """
    spark = data.spark
    job_dir = f"{destination}/light_changes"
    top_n_table = StoredTable(
        spark, f"{job_dir}/front", ["product_id"], QUEUE_FRONT_SCHEMA
    )
    result_table = StoredTable(
        spark, f"{job_dir}/result", ["product_id", "milestone"], MILESTONE_SCHEMA
    )

    thresholds = explode(_milestone_thresholds(data.settings.bands)).alias(
        "milestone", "needed"
    )
    product_targets = data.products.withColumns(
        data.families.first_match("product_name", "target_count", "capacity")
    )
    milestones = product_targets.select("product_id", thresholds)
    max_rank = (
        data.table("course_family").select(thresholds).agg(F.max("needed")).first()[0]
        or 0
    )

    def process_batch(submissions: DataFrame, batch_id: int) -> None:
        user_key = ["product_id", "user_id"]
        applications = IdSet(submissions, "application_id").keep(data.applications)
        batch_data = data.using(
            application=applications, application_step_submission=submissions
        )
        new_completions = materialize(user_completions(batch_data))
        stored_completions = top_n_table.read(IdSet(new_completions, "product_id"))
        completions = (
            new_completions.union(stored_completions.drop("place"))
            .groupBy(user_key)
            .agg(F.min("completed_at").alias("completed_at"))
        )
        ranked_df = with_window_measures(
            completions,
            ["product_id"],
            ["completed_at", "user_id"],
            new_completions,
            place=row_number(),
        )
        top_n_df = ranked_df.filter(col("place") <= max_rank)
        milestone_candidates = top_n_table.upsert(
            top_n_df, batch_id
        ).withColumnsRenamed({"place": "needed", "completed_at": "reached_at"})
        result_table.upsert(
            milestone_candidates.join(milestones, ["product_id", "needed"]).select(
                MILESTONE_SCHEMA.fieldNames()
            ),
            batch_id,
        )

    process_available_batches(
        read_feed(spark, feeds, "application_step_submission"), job_dir, process_batch
    )
    return result_table.read()


def keep_stall_alerts(data: Admissions, feeds: str, destination: str) -> DataFrame:
    """Track an alert for each inactivity period that exceeds the idle limit, closing it when form activity resumes.

    The state holds each application's form dates, from which a batch recomputes its alerts. The latest inactivity
    period is stored regardless of length, because it can become an alert without any new data. Only alerts that are
    due by the `as_of` date are returned.
    """
    spark = data.spark
    job_dir = f"{destination}/stall_alerts"
    settings = data.settings
    result_table = StoredTable(
        spark, f"{job_dir}/result", ["application_id"], INACTIVITY_STATE_SCHEMA
    )
    resumed_date = col("resumed_date")
    idle_limit_days = settings.idle_limit_days

    def is_alert_candidate(period: Column) -> Column:
        return ~null_to_false(
            datediff(period["resumed_date"], period["last_active_date"])
            <= idle_limit_days
        )

    def process_batch(forms: DataFrame, batch_id: int) -> None:
        affected_ids = IdSet(forms, "application_id")
        stored_dates = result_table.read(affected_ids).select(
            "application_id", col("dates").alias("known")
        )
        merged_dates = (
            collect_form_dates(forms)
            .join(
                data.applicants.keep(affected_ids.keep(data.applications)),
                "application_id",
                "left_semi",
            )
            .join(stored_dates, "application_id", "left")
            .select(
                "application_id",
                sort_array(array_union("dates", coalesce("known", "dates"))).alias(
                    "dates"
                ),
            )
        )
        result_table.upsert(
            merged_dates.withColumn(
                "alerts", F.filter(build_inactivity_periods(), is_alert_candidate)
            ),
            batch_id,
        )

    process_available_batches(
        read_feed(spark, feeds, "application_form_submission"), job_dir, process_batch
    )
    return (
        result_table.read()
        .select("application_id", inline("alerts"))
        .select(
            "application_id",
            "last_active_date",
            date_add("last_active_date", idle_limit_days + 1).alias("alert_date"),
            when(resumed_date <= settings.today, resumed_date).alias("resumed_date"),
        )
        .filter(col("alert_date") <= settings.today)
    )


def keep_first_step_waits(
    data: Admissions, feeds: str, destination: str, within_hours: int = 24
) -> DataFrame:
    """Join the application and step submission feeds to find each application's first step within `within_hours`.

    The outcome is 'begun' if such a step exists, 'remind' if the deadline has passed at `as_of`, and 'waiting'
    otherwise. Unmatched submissions are buffered across batches only until their application arrives.
    """
    spark = data.spark
    job_dir = f"{destination}/first_step_waits"
    source_tables = ("application", "application_step_submission")
    result_table = StoredTable(
        spark, f"{job_dir}/result", ["application_id"], FIRST_STEP_SCHEMA
    )
    unmatched_table = StoredTable(
        spark,
        f"{job_dir}/unmatched",
        UNMATCHED_STEP_SCHEMA.fieldNames(),
        UNMATCHED_STEP_SCHEMA,
    )
    deadline = col("created_at") + hours_interval(within_hours)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each scan of the raw batch would read both feeds. Once materialized, a scan skips the other feed's files.
        materialized_df = materialize(batch_df)
        applications, submissions = (
            select_feed_rows(materialized_df, table) for table in source_tables
        )
        steps = submissions.select(
            "application_id", col("created_at").alias("handed_in_at")
        ).dropna()
        # These ID sets filter the state from earlier batches, so the first batch does not need them.
        application_ids = (
            IdSet(applications, "application_id") if result_table.exists() else None
        )
        step_application_ids = (
            IdSet(steps, "application_id") if result_table.exists() else None
        )

        deduplicated_df = deduplicate_across_batches(
            applications, "application_id", job_dir, batch_id, application_ids
        )
        non_staff_df = counted_applications(data.using(application=deduplicated_df))
        new_applications = materialize(
            non_staff_df.filter(all_not_null("created_at")).select(
                "application_id", "product_id", "created_at"
            )
        )
        affected_applications = result_table.read(step_application_ids).unionByName(
            new_applications, allowMissingColumns=True
        )
        buffered_steps = unmatched_table.read(application_ids)
        updates = (
            lookup_join(
                steps.union(buffered_steps), affected_applications, "application_id"
            )
            .filter(col("handed_in_at").between(col("created_at"), deadline))
            .filter(~null_to_false(col("first_step_at") <= col("handed_in_at")))
            .unionByName(new_applications, allowMissingColumns=True)
            .groupBy(new_applications.columns)
            .agg(F.min("handed_in_at").alias("first_step_at"))
        )
        result_table.upsert(updates, batch_id)
        # Update the buffer last, so that a batch retried after a failure still finds the buffered submissions.
        unmatched_table.upsert(
            filter_unseen_references(
                steps, "application_id", job_dir, step_application_ids
            ).distinct(),
            batch_id,
            drop=buffered_steps,
        )

    stream = read_feeds(spark, feeds, *source_tables).select(
        "feed", "application_id", "user_id", "product_id", "created_at"
    )
    process_available_batches(stream, job_dir, process_batch)
    outcome = (
        when(isnotnull("first_step_at"), "begun")
        .when(deadline <= timestamp_ntz_lit(data.settings.as_of), "remind")
        .otherwise("waiting")
    )
    return result_table.read().select(
        "application_id", "product_id", "first_step_at", outcome.alias("outcome")
    )


def _milestone_thresholds(bands: Bands) -> Column:
    """Build a map column from each milestone to the number of completions required to reach it."""
    capacity = col("capacity")
    thresholds = {
        "target_yellow": red_below(bands),
        "target_green": col("target_count"),
        "capacity_yellow": ceil(capacity * float(bands.fill_red_below) / 100),
        "capacity_green": ceil(capacity * float(bands.fill_green_from) / 100),
    }
    return map_from_arrays(lit(list(thresholds)), array(*thresholds.values()))
