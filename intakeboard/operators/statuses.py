"""Operators for the application status log.

Status changes are ordered by log_id, because timestamps and arrival order are unreliable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, max_by, struct, when

from intakeboard.functions.rules import (
    APPLYING,
    CANCELLED,
    SUBMITTED,
    null_to_false,
    normalized_status,
)
from intakeboard.functions.times import timestamp_ntz_lit
from intakeboard.operators.ordering import (
    group_sum,
    last_non_null_before,
    with_window_measures,
    running_sum,
)
from intakeboard.sources.admissions import Admissions


def snapshot_at_cutoff(data: Admissions) -> Admissions:
    """Return a point-in-time snapshot of the tables as of the cutoff.

    Rows with a null timestamp or one at or after the cutoff are dropped, and statuses are restored from the log.
    """
    cutoff = timestamp_ntz_lit(data.settings.cutoff())
    changes_by_application = data.status_log.filter(col("changed_at") < cutoff).groupBy(
        "application_id"
    )
    latest_statuses = changes_by_application.agg(
        max_by(struct("applying_status"), "log_id").alias("latest")
    )
    status_at_cutoff = when(isnull("latest"), APPLYING).otherwise(
        col("latest.applying_status")
    )
    applications = data.applications.filter(col("created_at") < cutoff).join(
        latest_statuses, "application_id", "left"
    )
    return data.using(
        application=applications.withColumn("applying_status", status_at_cutoff).drop(
            "latest"
        ),
        application_step_submission=data.submissions.filter(col("created_at") < cutoff),
        application_form_submission=data.forms.filter(col("submitted_at") < cutoff),
    )


def get_cancellations(data: Admissions) -> DataFrame:
    """Return each transition from another status to cancelled.

    `after_submitting` flags transitions from submitted, and `undone` flags those followed by a reactivation.
    """
    changes = data.status_log.select(
        "application_id", "log_id", normalized_status().alias("status"), "changed_at"
    )
    active_flag = null_to_false(col("status").isin(APPLYING, SUBMITTED)).cast("int")
    history = with_window_measures(
        changes.distinct(),
        ["application_id"],
        ["log_id"],
        sample_from=changes,
        prior=last_non_null_before(struct("status")),
        revivals_so_far=running_sum(active_flag),
        revivals=group_sum(active_flag),
    )
    return history.filter(
        (col("status") == CANCELLED) & ~null_to_false(col("prior.status") == CANCELLED)
    ).select(
        "application_id",
        "log_id",
        "changed_at",
        null_to_false(col("prior.status") == SUBMITTED).alias("after_submitting"),
        (col("revivals") > col("revivals_so_far")).alias("undone"),
    )
