"""Person-level applicant queries: deduplication, reapplications, reminders and retention."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    get,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
)

from intakeboard.functions.names import normalize_email
from intakeboard.functions.rules import (
    APPLYING,
    null_to_false,
    is_cancelled,
    is_not_cancelled,
    is_staff,
    is_submitted,
    all_not_null,
    inactive_step,
    normalized_status,
)
from intakeboard.functions.times import (
    DAY,
    HOUR,
    DAYS_PER_WEEK,
    days_between,
    elapsed_time,
    local_date,
    to_week_start,
)
from intakeboard.operators.applicants import (
    cohort_applications,
    counted_applications,
    product_families,
)
from intakeboard.operators.cohorts import reported_cohorts
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.ordering import (
    last_non_null_before,
    with_window_measures,
    row_number,
)
from intakeboard.operators.predecessors import catalogue_predecessors
from intakeboard.operators.progress import get_activity_events
from intakeboard.operators.scope import filter_by_applications, filter_by_cohorts
from intakeboard.operators.stalls import get_stall_candidates, add_stall_threshold
from intakeboard.settings import DEFAULT_SETTINGS, Settings, StallRule
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize

_ARRIVAL_ORDER = ["created_at", "application_id"]


def applicant_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each cohort's application rows by category: unknown user, staff, incomplete account, repeat, applicant."""
    data = Admissions(spark, source, settings)
    user_kind = (
        when(is_staff(settings), "staff")
        .when(~is_staff(settings), "applicant")
        .otherwise("incomplete_user")
    )
    per_user = (
        data.applications.filter(all_not_null("product_id"))
        .groupBy("product_id", "user_id")
        .agg(count("*").alias("rows"), bool_or(is_not_cancelled()).alias("live"))
    )
    classified = lookup_join(
        per_user,
        data.users.select("user_id", user_kind.alias("kind")),
        "user_id",
        "left",
    )
    row_count = col("rows")
    is_applicant = col("kind") == "applicant"
    return (
        classified.fillna({"kind": "unknown_user"})
        .groupBy("product_id")
        .agg(
            F.sum(row_count).alias("application_rows"),
            *(
                F.sum(when(col("kind") == excluded_kind, row_count).otherwise(0)).alias(
                    f"{excluded_kind}_rows"
                )
                for excluded_kind in ("unknown_user", "staff", "incomplete_user")
            ),
            F.sum(when(is_applicant, row_count - 1).otherwise(0)).alias("repeat_rows"),
            count_if(is_applicant).alias("applicants"),
            count_if(is_applicant & col("live")).alias("live_applicants"),
        )
    )


def reapplications(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each repeat application to a cohort, with the previous attempt and whether that was cancelled."""
    data = Admissions(spark, source, settings)
    attempts = data.applications.filter(
        all_not_null("user_id", "product_id", "created_at")
    ).select(
        "user_id",
        "product_id",
        *_ARRIVAL_ORDER,
        null_to_false(is_cancelled()).alias("cancelled"),
        null_to_false(is_submitted()).alias("submitted"),
    )
    numbered = with_window_measures(
        attempts,
        ["user_id", "product_id"],
        _ARRIVAL_ORDER,
        attempt_number=row_number(),
        prior=last_non_null_before(struct("application_id", "created_at", "cancelled")),
    )
    return data.applicants.keep(numbered.filter(col("attempt_number") > 1)).select(
        "application_id",
        "user_id",
        "product_id",
        "attempt_number",
        col("prior.application_id").alias("prior_application_id"),
        col("prior.cancelled").alias("prior_cancelled"),
        "submitted",
        elapsed_time("prior.created_at", "created_at", HOUR).alias("hours_between"),
    )


def returning_applicants(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count how many unfinished applicants from each cohort's previous intake reapplied, and how many submitted."""
    data = Admissions(spark, source, settings)
    predecessors = materialize(catalogue_predecessors(data))
    cohort_users = materialize(
        cohort_applications(data)
        .groupBy("product_id", "user_id")
        .agg(null_to_false(bool_or(is_submitted())).alias("submitted"))
    )
    unfinished = cohort_users.filter(~col("submitted")).select(
        col("product_id").alias("prev_product_id"), "user_id"
    )
    returned_counts = (
        lookup_join(cohort_users, predecessors, "product_id")
        .join(unfinished, ["prev_product_id", "user_id"], "left_semi")
        .groupBy("product_id")
        .agg(
            count("*").alias("returned"),
            count_if("submitted").alias("returned_submitted"),
        )
    )
    unfinished_counts = unfinished.groupBy("prev_product_id").agg(
        count("*").alias("prev_unfinished")
    )
    return (
        lookup_join(predecessors, unfinished_counts, "prev_product_id", "left")
        .join(returned_counts, "product_id", "left")
        .fillna(0)
        .withColumn("return_rate", try_divide("returned", "prev_unfinished"))
    )


def family_switches(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count course family transitions between a user's consecutive applications, with the mean days between them."""
    data = Admissions(spark, source, settings)
    dated = data.applications.filter(all_not_null("user_id", "created_at")).select(
        "user_id", "product_id", *_ARRIVAL_ORDER
    )
    applications = lookup_join(
        data.applicants.keep(dated), product_families(data), "product_id"
    )
    prior = last_non_null_before(struct("product_id", "family_code", "created_at"))
    transitions = (
        with_window_measures(
            applications, ["user_id"], _ARRIVAL_ORDER, sample_from=dated, prior=prior
        )
        .filter(col("prior.product_id") != col("product_id"))
        .groupBy(
            col("prior.family_code").alias("from_family"),
            col("family_code").alias("to_family"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("user_id").alias("users"),
            avg(elapsed_time("prior.created_at", "created_at", DAY)).alias("mean_days"),
        )
    )
    return transitions.withColumn(
        "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_family"))
    )


def duplicate_accounts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return accounts that share a normalized email, with the number of cohorts in which each is double-counted."""
    data = Admissions(spark, source, settings)
    accounts = materialize(_get_user_mailboxes(data))
    mailboxes = accounts.groupBy("mailbox").agg(
        F.min("user_id").alias("main_user_id"), count("*").alias("accounts")
    )
    duplicates = materialize(
        lookup_join(accounts, mailboxes.filter(col("accounts") > 1), "mailbox")
    )

    applications = data.applications.select("user_id", "product_id").dropna()
    user_products = lookup_join(
        applications, duplicates.select("user_id", "main_user_id"), "user_id"
    ).distinct()
    join_keys = ["main_user_id", "product_id"]
    double_counted = (
        user_products.groupBy(join_keys)
        .count()
        .filter(col("count") > 1)
        .select(join_keys)
    )
    shared_counts = (
        lookup_join(user_products, double_counted, join_keys)
        .groupBy("user_id")
        .agg(count("*").alias("shared_products"))
    )
    return duplicates.join(shared_counts, "user_id", "left").fillna(
        {"shared_products": 0}
    )


def reminder_list(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return today's reminders: one row per normalized email, for its stalled application with the nearest deadline.

    The application must be to a reported cohort, still in progress, and stalled under the stricter, documented rule.
    Applicants who have submitted to any reported cohort, from any of their accounts, are excluded.
    """
    data = Admissions(spark, source, replace(settings, stall_rule=StallRule.DOCUMENTED))
    cohorts = materialize(add_stall_threshold(reported_cohorts(data), data))
    data = filter_by_cohorts(data, cohorts)
    data = filter_by_applications(
        data, data.applications.filter(normalized_status() == APPLYING)
    )
    applications = lookup_join(data.applications, cohorts, "product_id")
    reminder = struct(
        F.abs("remaining_days").alias("days_left"),
        "application_id",
        "user_id",
        "product_id",
        "cohort_name",
        col("max_step").alias("step_reached"),
        days_between("last_form_at", settings.today).alias("idle_days"),
    )
    stalled = (
        get_stall_candidates(
            data.using(application=applications.filter(normalized_status() == APPLYING))
        )
        .filter(inactive_step(settings.today, data.settings) < col("threshold"))
        .select("user_id", reminder.alias("reminder"), lit(False).alias("submitted"))
    )
    submitted = data.applicants.keep(applications.filter(is_submitted())).select(
        "user_id", lit(None), lit(True)
    )
    return (
        lookup_join(stalled.union(submitted), _get_user_mailboxes(data), "user_id")
        .groupBy("mailbox")
        .agg(
            F.min("reminder").alias("reminder"), bool_or("submitted").alias("submitted")
        )
        .filter(all_not_null("mailbox") & ~col("submitted"))
        .select("mailbox", "reminder.*")
    )


def weekly_retention(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute retention by local week of first application, counting applications and submissions as activity."""
    data = Admissions(spark, source, settings)
    active_weeks = get_activity_events(data).select(
        "application_id", to_week_start(local_date("active_at", settings)).alias("week")
    )
    applications = counted_applications(data)
    application_weeks = applications.filter(all_not_null("created_at")).select(
        "user_id",
        to_week_start(local_date("created_at", settings)).alias("week"),
        lit(True).alias("starts"),
    )
    user_activity = (
        active_weeks.distinct()
        .join(applications, "application_id")
        .select("user_id", "week", lit(False))
    )
    counts = (
        application_weeks.union(user_activity)
        .groupBy("user_id")
        .agg(
            F.min(when(col("starts"), col("week"))).alias("first_week"),
            collect_set("week").alias("weeks"),
        )
        .select("first_week", explode("weeks").alias("week"))
        .filter(col("week") >= col("first_week"))
        .groupBy(
            "first_week",
            floor(days_between("first_week", "week") / DAYS_PER_WEEK).alias(
                "week_offset"
            ),
        )
        .agg(count("*").alias("active_users"))
    )
    new_users = min_by("active_users", "week_offset").over(
        Window.partitionBy("first_week")
    )
    return counts.select(
        "first_week", "week_offset", new_users.alias("new_users"), "active_users"
    ).withColumn("retention", col("active_users") / col("new_users"))


def rolling_active_applicants(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact daily and trailing seven-day active user counts for each cohort.

    Each active day expands to an interval that ends before the user's next active day and lasts at most a week. A
    user's intervals never overlap, so a plain row count gives the distinct user count.
    """
    data = Admissions(spark, source, settings)
    active_days = get_activity_events(data).select(
        "application_id", to_date("active_at").alias("day")
    )
    activity = (
        active_days.filter(col("day") <= settings.today)
        .distinct()
        .join(cohort_applications(data), "application_id")
    )
    day = col("day")
    gap_days = datediff(get("days", col("index") + 1), day) - 1
    max_offset = least(
        gap_days, datediff(lit(settings.today), day), lit(DAYS_PER_WEEK - 1)
    )
    return (
        activity.groupBy("product_id", "user_id")
        .agg(sort_array(collect_set(day)).alias("days"))
        .select("product_id", "days", posexplode("days").alias("index", "day"))
        .select(
            "product_id", day, explode(sequence(lit(0), max_offset)).alias("days_on")
        )
        .groupBy("product_id", date_add(day, "days_on").alias("activity_date"))
        .agg(
            count_if(col("days_on") == 0).alias("active_day"),
            count("*").alias("active_week"),
        )
    )


def _get_user_mailboxes(data: Admissions) -> DataFrame:
    return data.users.select("user_id", normalize_email("email").alias("mailbox"))
