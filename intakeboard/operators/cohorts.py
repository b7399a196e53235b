"""Select the cohorts that a report covers.

These operators accept multiple report dates and return one row per report_date and cohort, so a backfill scans the
tables once rather than once per day. The report date defaults to today.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    struct,
    when,
)

from intakeboard.functions.rules import (
    has_allowed_name,
    is_funded,
    is_recruiting,
    all_not_null,
)
from intakeboard.functions.times import (
    at_time,
    days_between,
    explode_dates,
    timestamp_ntz_lit,
    report_date,
)
from intakeboard.operators.applicants import cohort_applications
from intakeboard.operators.scope import filter_by_cohorts
from intakeboard.sources.admissions import Admissions

COHORT_DAY_KEYS = ["report_date", "product_id"]


def recruiting_products(data: Admissions, days: Sequence[date] = ()) -> DataFrame:
    """Return products that are accepting applications and have not started classes."""
    settings = data.settings
    products_by_date = data.products.withColumn(
        "report_date", explode_dates(days or [settings.today])
    )
    return products_by_date.filter(
        is_recruiting(at_time("report_date", settings.as_of.time()), settings)
    )


def funded_product_ids(data: Admissions) -> DataFrame:
    """Return the IDs of products with a state-funded application from any user, including staff."""
    return (
        data.applications.filter(is_funded(data.settings))
        .select("product_id")
        .distinct()
    )


def day_counters(day: str | date) -> dict[str, Column]:
    """Return columns for the days since a product's application start and end dates.

    `remaining_days` is negative before the end date.
    """
    return {
        "elapsed_days": days_between("apply_start_date", day),
        "remaining_days": days_between("apply_end_date", day),
    }


def open_products(data: Admissions, days: Sequence[date] = ()) -> DataFrame:
    """Return recruiting, state-funded products with no blocked word in their name, keeping the lowest ID per name."""
    candidates = recruiting_products(data, days).filter(has_allowed_name(data.settings))
    return _deduplicate_by_name(
        candidates.join(funded_product_ids(data), "product_id", "left_semi")
    )


def start_counts(data: Admissions) -> DataFrame:
    """Return each cohort's name and its application counts as of today's and yesterday's cutoffs.

    The cohort name is the minimum product_name across its applicants' applications. Cohorts with no name are dropped.
    """
    before_today_cutoff, before_yesterday_cutoff = (
        col("created_at") < timestamp_ntz_lit(data.settings.cutoff(days_back))
        for days_back in (0, 1)
    )
    # Pre-aggregate with the name as a grouping key, because min() on a string forces a sort-based aggregation.
    return (
        cohort_applications(data)
        .filter(before_today_cutoff)
        .groupBy("product_id", "product_name")
        .agg(
            count("*").alias("today"),
            count_if(before_yesterday_cutoff).alias("yesterday"),
        )
        .groupBy("product_id")
        .agg(
            F.min("product_name").alias("cohort_name"),
            F.sum("today").alias("started"),
            F.sum("yesterday").alias("started_yesterday"),
        )
        .filter(all_not_null("cohort_name", "started"))
    )


def named_cohorts(data: Admissions) -> DataFrame:
    """Return all cohorts that have a name as of today, whether or not they are open."""
    return start_counts(data).select("product_id", "cohort_name")


def reported_cohorts(data: Admissions, days: Sequence[date] = ()) -> DataFrame:
    """Return open, named cohorts with their day counters and started counts, in a single scan of the applications.

    The counts are row counts rather than distinct users, so they include cancelled and repeat applications.
    """
    settings = data.settings
    days = days or [settings.today]
    candidates = recruiting_products(data, days).filter(has_allowed_name(settings))
    applications = data.applicants.flag(
        filter_by_cohorts(data, candidates).applications, "by_applicant"
    )
    # Applications counted before the first report date share one date bucket; those never counted share the null one.
    is_counted = col("by_applicant") & (
        col("created_at") < timestamp_ntz_lit(settings.on(max(days)).cutoff())
    )
    first_counted_date = greatest(
        report_date("created_at", settings), lit(min(days) - timedelta(days=1))
    )
    daily_counts = applications.groupBy(
        "product_id",
        "product_name",
        when(is_counted, first_counted_date).alias("since"),
    ).agg(count("*").alias("count"), bool_or(is_funded(settings)).alias("funded"))
    is_counted_today = col("since") <= col("report_date")
    is_counted_yesterday = col("since") < col("report_date")
    cumulative_counts = (
        daily_counts.withColumn("report_date", explode_dates(days))
        .groupBy(COHORT_DAY_KEYS)
        .agg(
            bool_or("funded").alias("funded"),
            F.min(when(is_counted_today, col("product_name"))).alias("cohort_name"),
            F.sum(when(is_counted_today, col("count"))).alias("started"),
            F.sum(when(is_counted_yesterday, col("count")).otherwise(0)).alias(
                "started_yesterday"
            ),
        )
    )
    cohorts = _deduplicate_by_name(
        candidates.join(cumulative_counts.filter("funded"), COHORT_DAY_KEYS)
    ).filter(all_not_null("cohort_name"))
    return cohorts.select(
        *COHORT_DAY_KEYS,
        "elapsed_days",
        "remaining_days",
        "cohort_name",
        "started",
        "started_yesterday",
    )


def _deduplicate_by_name(products: DataFrame) -> DataFrame:
    """Keep the row with the lowest ID per report_date and case-insensitive product_name, and add day counters."""
    product_struct = struct("product_id", *products.drop(*COHORT_DAY_KEYS).columns)
    deduplicated = products.groupBy("report_date", lower("product_name")).agg(
        F.min(product_struct).alias("kept")
    )
    return deduplicated.select("report_date", "kept.*").withColumns(
        day_counters("report_date")
    )
