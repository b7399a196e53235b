"""Incrementally maintained counts per cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from intakeboard.functions.grading import percent
from intakeboard.functions.rules import (
    null_to_false,
    is_cancelled,
    is_funded,
    is_submitted,
    all_not_null,
    normalized_status,
)
from intakeboard.functions.times import report_date
from intakeboard.operators.applicants import cohort_applications
from intakeboard.operators.changes import get_latest_changes
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.progress import first_submissions, max_step_orders
from intakeboard.sources.admissions import Admissions
from intakeboard.sources.id_sets import IdSet
from intakeboard.sources.schemas import BIGINT, DATE, FLAG, TEXT, TIME, columns
from intakeboard.sources.tables import StoredTable
from intakeboard.streaming.feeds import (
    add_to_totals,
    process_available_batches,
    deduplicate_across_batches,
    read_feed,
    read_feeds,
    select_feed_rows,
)

DAILY_STARTS_SCHEMA = columns(
    product_id=BIGINT,
    report_date=DATE,
    started=BIGINT,
    funded=BIGINT,
    last_created_at=TIME,
)
COUNTED_USER_SCHEMA = columns(product_id=BIGINT, user_id=BIGINT, figure=TEXT)
FUNNEL_SCHEMA = columns(
    product_id=BIGINT, started=BIGINT, completed=BIGINT, cancelled=BIGINT
)
STATUS_GROUP_SCHEMA = columns(product_id=BIGINT, status=TEXT)
TRANSITION_SCHEMA = columns(
    application_id=BIGINT,
    last_change_id=BIGINT,
    leaves=STATUS_GROUP_SCHEMA,
    enters=STATUS_GROUP_SCHEMA,
    was_changed=FLAG,
)


def keep_daily_starts(data: Admissions, feeds: str, destination: str) -> DataFrame:
    """Count new and state-funded applications per cohort and report date. Late rows update their original date."""
    spark = data.spark
    job_dir = f"{destination}/daily_starts"
    result_table = StoredTable(
        spark, f"{job_dir}/result", ["product_id", "report_date"], DAILY_STARTS_SCHEMA
    )

    def process_batch(applications: DataFrame, batch_id: int) -> None:
        new_applications = deduplicate_across_batches(
            applications, "application_id", job_dir, batch_id
        )
        valid_applications = cohort_applications(
            data.using(application=new_applications)
        ).filter(all_not_null("created_at"))
        deltas = valid_applications.select(
            "product_id",
            report_date("created_at", data.settings).alias("report_date"),
            lit(1).alias("started"),
            null_to_false(is_funded(data.settings)).cast("int").alias("funded"),
            col("created_at").alias("last_created_at"),
        )
        add_to_totals(
            result_table, deltas, batch_id, size="started", maxima=["last_created_at"]
        )

    process_available_batches(
        read_feed(spark, feeds, "application"), job_dir, process_batch
    )
    return result_table.read()


def keep_cohort_funnel(data: Admissions, feeds: str, destination: str) -> DataFrame:
    """Maintain each cohort's started, completed and cancelled counts from the application and step submission feeds.

    Either feed may be ahead of the other, so every application affected by a batch is joined with all its stored
    steps. Only users who were not counted before are added to the totals, so no cohort is ever fully recomputed.
    """
    spark = data.spark
    job_dir = f"{destination}/cohort_funnel"
    source_tables = ("application", "application_step_submission")
    applications_table = StoredTable(spark, f"{job_dir}/applications")
    submitted_steps_table = StoredTable(spark, f"{job_dir}/handed_in")
    counted_users_table = StoredTable(
        spark, f"{job_dir}/people", schema=COUNTED_USER_SCHEMA
    )
    result_table = StoredTable(
        spark, f"{job_dir}/result", ["product_id"], FUNNEL_SCHEMA
    )
    step_key = ["application_id", "step_order"]
    metrics = FUNNEL_SCHEMA.fieldNames()[1:]

    def tag_with_metric(metric: str, df: DataFrame) -> DataFrame:
        return df.select("product_id", "user_id", lit(metric).alias("figure"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_data = data.using(
            application=deduplicate_across_batches(
                select_feed_rows(batch_df, "application"),
                "application_id",
                job_dir,
                batch_id,
            ),
            application_step_submission=select_feed_rows(
                batch_df, "application_step_submission"
            ),
        )
        enriched_applications = lookup_join(
            cohort_applications(batch_data), max_step_orders(data), "product_id", "left"
        ).select(
            "application_id",
            "product_id",
            "user_id",
            when(is_submitted(), col("last_step")).alias("step_order"),
            is_cancelled().alias("cancelled"),
        )
        new_applications = applications_table.append(enriched_applications, batch_id)
        new_steps = submitted_steps_table.append(
            first_submissions(batch_data).select(step_key).dropna(), batch_id
        )

        affected_ids = IdSet(
            new_applications.select(step_key).union(new_steps), "application_id"
        )
        submitted_applications = applications_table.read(affected_ids).filter(
            all_not_null("step_order")
        )
        completions = submitted_applications.join(
            submitted_steps_table.read(affected_ids), step_key, "left_semi"
        )
        cancellations = new_applications.filter("cancelled")
        candidate_users = tag_with_metric("completed", completions).union(
            tag_with_metric("cancelled", cancellations)
        )
        counted_users = counted_users_table.read(
            IdSet(submitted_applications.union(cancellations), "user_id")
        )
        new_users = counted_users_table.append(
            candidate_users.distinct().join(
                counted_users, candidate_users.columns, "left_anti"
            ),
            batch_id,
        )

        events = new_users.union(tag_with_metric("started", new_applications))
        count_exprs = [
            count_if(col("figure") == metric).alias(metric) for metric in metrics
        ]
        add_to_totals(
            result_table,
            events.groupBy("product_id").agg(*count_exprs),
            batch_id,
            size="started",
        )

    process_available_batches(
        read_feeds(spark, feeds, *source_tables), job_dir, process_batch
    )
    return result_table.read().withColumn(
        "conversion_pct", percent("completed", "started")
    )


def keep_status_counts(data: Admissions, feeds: str, destination: str) -> DataFrame:
    """Count applications per cohort and status, seeded from the application table and updated from the change feed.

    An application's latest change moves it from one (product_id, status) group to another. These transitions are
    stored both to adjust the totals and to detect out-of-order or duplicate changes.
    """
    spark = data.spark
    job_dir = f"{destination}/status_counts"
    transitions_table = StoredTable(spark, f"{job_dir}/moves", schema=TRANSITION_SCHEMA)
    result_table = StoredTable(
        spark, f"{job_dir}/result", STATUS_GROUP_SCHEMA.fieldNames()
    )
    if not result_table.exists():
        status_groups = data.applications.filter(all_not_null("product_id")).groupBy(
            *_status_group_columns()
        )
        result_table.replace(
            status_groups.agg(
                count("*").alias("applications"), lit(0).cast(BIGINT).alias("changed")
            )
        )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        affected_ids = IdSet(changes, "application_id")
        new_transitions = transitions_table.append(
            _compute_status_transitions(
                changes,
                affected_ids.keep(data.applications),
                transitions_table.read(affected_ids),
            ),
            batch_id,
        )
        increments = new_transitions.select(
            "enters.*", lit(1).alias("applications"), lit(1).alias("changed")
        )
        decrements = new_transitions.select(
            "leaves.*", lit(-1), -col("was_changed").cast("int")
        )
        add_to_totals(
            result_table,
            increments.union(decrements).filter(all_not_null("product_id")),
            batch_id,
            size="applications",
        )

    process_available_batches(
        read_feed(spark, feeds, "application_change"), job_dir, process_batch
    )
    return result_table.read()


def _compute_status_transitions(
    changes: DataFrame, applications: DataFrame, previous_transitions: DataFrame
) -> DataFrame:
    """Return the previous and new status group, if any, of each application updated by `changes`."""
    status_group = struct(*_status_group_columns())
    initial_state = applications.select(
        "application_id", status_group.alias("starting")
    )
    current_state = previous_transitions.groupBy("application_id").agg(
        F.max("last_change_id").alias("applied_id"),
        max_by("enters", "last_change_id").alias("current"),
    )
    was_changed = isnotnull("applied_id")
    return (
        get_latest_changes(changes)
        .join(current_state, "application_id", "left")
        .join(initial_state, "application_id", "left")
        .filter(~was_changed | (col("last_change_id") > col("applied_id")))
        .select(
            "application_id",
            "last_change_id",
            when(was_changed, col("current"))
            .otherwise(col("starting"))
            .alias("leaves"),
            when(~col("deleted"), status_group).alias("enters"),
            was_changed.alias("was_changed"),
        )
    )


def _status_group_columns() -> list[Column]:
    return [
        col("product_id"),
        coalesce(normalized_status(), lit("unknown")).alias("status"),
    ]
