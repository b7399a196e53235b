"""Intermediate results for each stage of the report, for tracing a metric back to its source records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from intakeboard.functions.rules import (
    has_allowed_name,
    is_cancelled,
    is_idle,
    is_not_cancelled,
    is_submitted,
    all_not_null,
)
from intakeboard.functions.times import days_between, timestamp_ntz_lit
from intakeboard.operators.applicants import counted_applications
from intakeboard.operators.cohorts import (
    day_counters,
    funded_product_ids,
    named_cohorts,
    open_products,
    recruiting_products,
    reported_cohorts,
)
from intakeboard.operators.feed import flag_families_with_cohorts
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.predecessors import with_predecessor
from intakeboard.operators.progress import latest_forms, known_step_submissions
from intakeboard.operators.stalls import get_stall_candidates, add_stall_threshold
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source


def filter_open_window(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return products whose application window is open and whose classes have not started."""
    return recruiting_products(Admissions(spark, source, settings)).drop("report_date")


def filter_name_blocklist(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return products whose name contains no blocklisted word."""
    return Admissions(spark, source, settings).products.filter(
        has_allowed_name(settings)
    )


def join_funded_cohorts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return products with at least one state-funded application."""
    data = Admissions(spark, source, settings)
    return data.products.join(funded_product_ids(data), "product_id", "left_semi")


def cohort_day_counters(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each product's days since opening and signed days since closing."""
    products = Admissions(spark, source, settings).products.withColumns(
        day_counters(settings.today)
    )
    return products.select("product_id", "elapsed_days", "remaining_days")


def filter_reportable(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return open cohorts with at least one applicant before the cutoff; the report skips the others."""
    return reported_cohorts(Admissions(spark, source, settings)).select(
        "product_id", "cohort_name"
    )


def join_applicants(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join applications to their user accounts, dropping applications with no matching user."""
    data = Admissions(spark, source, settings)
    return lookup_join(data.applications, data.users, "user_id")


def filter_staff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the applications included in the report: those from complete, non-staff accounts."""
    return counted_applications(Admissions(spark, source, settings))


def join_cohort_scope(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return non-staff applications to open cohorts."""
    data = Admissions(spark, source, settings)
    return lookup_join(
        counted_applications(data),
        open_products(data).select("product_id"),
        "product_id",
        "left_semi",
    )


def filter_cutoff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return non-staff applications created before today's cutoff, flagging those that also precede yesterday's."""
    created_at = col("created_at")
    before_cutoff = counted_applications(Admissions(spark, source, settings)).filter(
        created_at < timestamp_ntz_lit(settings.cutoff())
    )
    before_yesterday = (
        created_at < timestamp_ntz_lit(settings.cutoff(days_back=1))
    ).alias("before_yesterday")
    return before_cutoff.select(
        "application_id", "product_id", "created_at", before_yesterday
    )


def filter_status(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return non-staff applications with a non-null status, along with the report's three status flags."""
    applications = counted_applications(Admissions(spark, source, settings))
    return applications.filter(all_not_null("applying_status")).select(
        "application_id",
        "product_id",
        is_submitted().alias("submitted"),
        is_not_cancelled().alias("live"),
        is_cancelled().alias("cancelled"),
    )


def join_step_progress(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all submissions of known steps for non-staff applications, with the step order."""
    data = Admissions(spark, source, settings)
    submissions = lookup_join(
        known_step_submissions(data), counted_applications(data), "application_id"
    )
    return submissions.select(
        "application_id",
        "user_id",
        "product_id",
        "step_id",
        "step_order",
        "handed_in_at",
    )


def filter_step_position(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the step submissions used by the report: those at the cohort's last step or below its stall threshold."""
    data = Admissions(spark, source, settings)
    thresholds = add_stall_threshold(named_cohorts(data), data)
    flagged = lookup_join(
        join_step_progress(spark, source, settings), thresholds, "product_id"
    ).select(
        "application_id",
        "product_id",
        "step_order",
        "handed_in_at",
        (col("step_order") == col("last_step")).alias("at_last_step"),
        (col("step_order") < col("threshold")).alias("below_threshold"),
    )
    return flagged.filter(col("at_last_step") | col("below_threshold"))


def latest_form_id(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the highest form id for each application."""
    return latest_forms(Admissions(spark, source, settings)).select(
        "application_id", "last_form_id"
    )


def join_latest_form(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the id, timestamp and title of each application's latest form."""
    return latest_forms(Admissions(spark, source, settings))


def filter_inactive(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each application's latest form if it is older than the idle limit."""
    idle_forms = latest_forms(Admissions(spark, source, settings)).filter(
        is_idle("last_form_at", settings.today, settings)
    )
    idle_days = days_between("last_form_at", settings.today).alias("idle_days")
    return idle_forms.select(
        "application_id", "last_form_id", "last_form_at", idle_days
    )


def join_stall_candidates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the stall rule inputs for non-staff cohort applications that have both a form and a known step."""
    return get_stall_candidates(Admissions(spark, source, settings)).select(
        "application_id",
        "user_id",
        "product_id",
        "last_form_id",
        "last_form_at",
        "min_step",
        "max_step",
    )


def join_previous_cohort(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each reported cohort with the predecessor product it is compared against."""
    data = Admissions(spark, source, settings)
    linked = with_predecessor(reported_cohorts(data), data)
    return linked.select("product_id", "cohort_name", "prev_status", "prev_product_id")


def join_family_plan(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cohort with the target and capacity of the first course family that matches its name."""
    data = Admissions(spark, source, settings)
    plan_columns = data.families.first_match(
        "cohort_name", "family_code", "target_count", "capacity"
    )
    return named_cohorts(data).withColumns(plan_columns)


def family_presence(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether each course family has a cohort in today's report."""
    data = Admissions(spark, source, settings)
    return flag_families_with_cohorts(reported_cohorts(data), data).select(
        "family_code", "present"
    )


def join_missing_families(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the course families with no cohort in today's report."""
    data = Admissions(spark, source, settings)
    missing = flag_families_with_cohorts(reported_cohorts(data), data).filter(
        ~col("present")
    )
    return missing.select("family_code", "display_name", "display_order")
