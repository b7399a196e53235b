"""Recruitment trends over time and comparisons with the previous intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    lower,
    nullifzero,
    sequence,
    sort_array,
    sqrt,
    to_date,
    try_divide,
    unix_date,
    when,
)

from intakeboard.functions.rules import (
    has_allowed_name,
    has_closed,
    is_cancelled,
    is_not_cancelled,
    is_submitted,
    all_not_null,
)
from intakeboard.functions.times import (
    DAYS_PER_WEEK,
    days_between,
    local_date,
    timestamp_ntz_lit,
    to_year_month,
    report_date,
)
from intakeboard.operators.applicants import (
    cohort_applications,
    family_applications,
    product_families,
)
from intakeboard.operators.cohorts import recruiting_products, reported_cohorts
from intakeboard.operators.joins import count_distinct_users, lookup_join
from intakeboard.operators.ordering import with_window_measures, row_number
from intakeboard.operators.predecessors import catalogue_predecessors
from intakeboard.operators.progress import completed_applications, user_completions
from intakeboard.operators.scope import filter_by_cohorts_and_applications
from intakeboard.operators.scorecard import compute_completed_counts
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize
from intakeboard.sources.id_sets import bit_mask, block_index


def daily_funnel_backfill(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each cohort's started and completed counts for every report date between its first and last event."""
    data = Admissions(spark, source, settings)
    start_events = cohort_applications(data).select(
        "product_id", "created_at", lit(True)
    )
    completion_events = user_completions(data).select(
        "product_id", "completed_at", lit(False)
    )
    daily_deltas = (
        start_events.union(completion_events)
        .toDF("product_id", "at", "starts")
        .filter(col("at") < timestamp_ntz_lit(settings.cutoff()))
        .groupBy("product_id", report_date("at", settings).alias("day"))
        .agg(
            count_if("starts").alias("started_delta"),
            count_if(~col("starts")).alias("completed_delta"),
        )
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "started": F.sum("started_delta").over(cumulative_window),
            "completed": F.sum("completed_delta").over(cumulative_window),
            "quiet_days": coalesce(
                datediff(lead("day").over(cumulative_window), "day") - 1, lit(0)
            ),
        }
    )
    is_event_day = col("days_on") == 0
    return running_totals.withColumn(
        "days_on", explode(sequence(lit(0), "quiet_days"))
    ).select(
        "product_id",
        date_add("day", "days_on").alias("report_date"),
        "started",
        when(is_event_day, col("started_delta")).otherwise(0).alias("started_delta"),
        "completed",
        when(is_event_day, col("completed_delta"))
        .otherwise(0)
        .alias("completed_delta"),
    )


def daily_start_spikes(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    at_least: int = 10,
    factor: float = 3,
) -> DataFrame:
    """Return the report dates on which a cohort's new applications exceed `factor` times the prior week's median.

    The distinct user count in `users` helps distinguish a campaign from repeat applications by a single user.
    """
    applications = cohort_applications(Admissions(spark, source, settings)).filter(
        all_not_null("created_at")
    )
    daily_counts = applications.groupBy(
        "product_id", report_date("created_at", settings).alias("report_date")
    ).agg(count("*").alias("started"), count_distinct("user_id").alias("users"))
    cohort_window = Window.partitionBy("product_id").orderBy("day")
    prior_week_counts = collect_list("started").over(
        cohort_window.rangeBetween(-DAYS_PER_WEEK, -1)
    )
    # Days without applications have no row. As zeros they would sort last, so a missing median element means zero.
    baseline = coalesce(
        get(sort_array(prior_week_counts, asc=False), DAYS_PER_WEEK // 2), lit(0)
    )
    started = col("started")
    return (
        daily_counts.withColumn("day", unix_date("report_date"))
        .withColumns(
            {"baseline": baseline, "age": col("day") - F.min("day").over(cohort_window)}
        )
        .filter(
            (col("age") >= DAYS_PER_WEEK)
            & (started >= at_least)
            & (started > factor * col("baseline"))
        )
        .select("product_id", "report_date", "started", "baseline", "users")
    )


def late_arrivals(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    clock_rows: int = 32,
) -> DataFrame:
    """Count applications and forms by how many daily reports they missed by arriving late, to size the backfill window.

    Ingestion time is not stored, but ids increase in arrival order. Rows are split by id into batches of `clock_rows`,
    and each batch's arrival date is estimated as the upper quartile of the previous batch's report dates. The estimate
    is robust to a streak of late rows and to a few future-dated rows. The first batch has none and counts as on time.
    """
    data = Admissions(spark, source, settings)
    applications = data.applications.select(
        lit("application"), "application_id", "created_at"
    )
    forms = data.forms.select(
        lit("application_form_submission"), "form_id", "submitted_at"
    )
    events = (
        applications.union(forms)
        .toDF("table_name", "id", "at")
        .filter(all_not_null("at"))
    )
    due_dates = events.select(
        "table_name", "id", report_date("at", settings).alias("due")
    )
    batch_index = floor((col("number") - 1) / clock_rows).alias("run")
    batches = materialize(
        with_window_measures(
            materialize(due_dates), ["table_name"], ["id"], number=row_number()
        )
        .groupBy("table_name", batch_index)
        .agg(sort_array(collect_list("due")).alias("dues"))
    )
    estimated_arrivals = batches.select(
        "table_name", col("run") + 1, get("dues", clock_rows * 3 // 4)
    )
    counts = (
        batches.join(
            estimated_arrivals.toDF("table_name", "run", "arrived"),
            ["table_name", "run"],
            "left",
        )
        .withColumn("due", explode("dues"))
        .groupBy(
            "table_name",
            greatest(days_between("due", "arrived"), lit(0)).alias("reports_missed"),
        )
        .agg(count("*").alias("row_count"))
    )
    table_window = Window.partitionBy("table_name")
    cumulative_count = F.sum("row_count").over(table_window.orderBy("reports_missed"))
    return counts.withColumn(
        "cumulative_share", cumulative_count / F.sum("row_count").over(table_window)
    )


def pace_against_previous(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each cohort's cumulative applications with its predecessor's, aligned by days since opening."""
    data = Admissions(spark, source, settings)
    application_periods = data.products.filter(all_not_null("apply_start_date")).drop(
        "product_name"
    )
    applications = cohort_applications(data).filter(all_not_null("created_at"))
    daily_counts = materialize(
        applications.groupBy("product_id", to_date("created_at").alias("day"))
        .count()
        .join(application_periods, "product_id")
        .groupBy(
            "product_id",
            greatest(days_between("apply_start_date", "day"), lit(0)).alias(
                "day_number"
            ),
        )
        .agg(F.sum("count").alias("arrivals"))
    )
    last_day_number = days_between(
        "apply_start_date", least(to_date("apply_end_date"), lit(settings.today))
    )
    cohort_pairs = catalogue_predecessors(data).join(
        application_periods.filter(all_not_null("apply_end_date")), "product_id"
    )
    day_spine = (
        lookup_join(
            cohort_pairs,
            application_periods.select(col("product_id").alias("prev_product_id")),
            "prev_product_id",
            "left_semi",
        )
        .filter(last_day_number >= 0)
        .select(
            "product_id",
            "prev_product_id",
            explode(sequence(lit(0), last_day_number)).alias("day_number"),
        )
    )
    prev_daily_counts = daily_counts.toDF(
        "prev_product_id", "day_number", "prev_arrivals"
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("day_number")
    return (
        lookup_join(
            day_spine, prev_daily_counts, ["prev_product_id", "day_number"], "left"
        )
        .join(daily_counts, ["product_id", "day_number"], "left")
        .fillna(0, ["arrivals", "prev_arrivals"])
        .select(
            "product_id",
            "day_number",
            "prev_product_id",
            F.sum("arrivals").over(cumulative_window).alias("started"),
            F.sum("prev_arrivals").over(cumulative_window).alias("prev_started"),
        )
        .withColumn("pace", try_divide("started", "prev_started"))
    )


def like_for_like_conversion(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each cohort's conversion rate with its predecessor's, including the z-score of the difference.

    Unlike the report, this uses the same definition for both cohorts: it counts users who did not cancel, and a
    completion means reaching that cohort's own last step.
    """
    data = Admissions(spark, source, settings)
    active_df = (
        cohort_applications(data)
        .filter(is_not_cancelled())
        .select("product_id", "user_id", lit(False).alias("finished"))
    )
    completed_df = completed_applications(data).select(
        "product_id", "user_id", lit(True)
    )
    counts = materialize(
        count_distinct_users(
            active_df.union(completed_df),
            ["product_id"],
            users=lit(True),
            completed=col("finished"),
        )
    )
    prev_counts = counts.toDF("prev_product_id", "prev_users", "prev_completed")
    cohort_pairs = lookup_join(
        catalogue_predecessors(data).join(counts, "product_id", "left"),
        prev_counts,
        "prev_product_id",
        "left",
    )

    users = nullifzero("users")
    prev_users = nullifzero("prev_users")
    pooled_rate = (col("completed") + col("prev_completed")) / (users + prev_users)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / users + 1 / prev_users)
    )
    return (
        cohort_pairs.fillna(0)
        .withColumn(
            "rate_change", col("completed") / users - col("prev_completed") / prev_users
        )
        .withColumn("z_score", try_divide("rate_change", standard_error))
    )


def target_projection(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project each reported cohort's completions to its deadline at last week's rate and rank shortfalls by family."""
    data = Admissions(spark, source, settings)
    family_columns = data.families.first_match(
        "cohort_name", "family_code", "target_count"
    )
    cohorts = (
        reported_cohorts(data)
        .withColumns(family_columns)
        .filter(all_not_null("family_code"))
    )
    submitted_data = filter_by_cohorts_and_applications(
        data, recruiting_products(data), is_submitted()
    )
    counts = compute_completed_counts(
        submitted_data, completed=0, week_ago=DAYS_PER_WEEK
    )
    projected_increase = floor(
        col("completed_last_week") * col("days_left") / DAYS_PER_WEEK
    )
    projections = materialize(
        cohorts.join(counts, "product_id", "left")
        .fillna(0, ["completed", "week_ago"])
        .select(
            "product_id",
            *family_columns,
            "completed",
            (col("completed") - col("week_ago")).alias("completed_last_week"),
            F.abs("remaining_days").alias("days_left"),
        )
        .withColumn("projected", col("completed") + projected_increase)
        .withColumn(
            "shortfall", greatest(col("target_count") - col("projected"), lit(0))
        )
    )
    ranked = with_window_measures(
        projections.withColumn("largest_first", -col("shortfall")),
        ["family_code"],
        ["largest_first", "days_left", "product_id"],
        shortfall_rank=row_number(),
    )
    return ranked.drop("largest_first")


def target_attainment(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the closed cohorts in each family that reached capacity or met their target.

    Comparing `completed_per_seat` with `target_per_seat` shows whether the target multiplier is realistic.
    Cohorts are matched to families by catalogue name, so cohorts with no applications are included.
    """
    data = Admissions(spark, source, settings)
    closed_products = data.products.filter(
        has_closed(timestamp_ntz_lit(settings.as_of), settings)
        & has_allowed_name(settings)
    )
    with_targets = closed_products.withColumns(
        data.families.first_match(
            "product_name", "family_code", "target_count", "capacity"
        )
    )
    cohorts = with_targets.join(
        compute_completed_counts(data, completed=0), "product_id", "left"
    ).fillna({"completed": 0})
    completed = col("completed")
    total_capacity = F.sum("capacity")
    return (
        cohorts.filter(all_not_null("family_code"))
        .groupBy("family_code")
        .agg(
            count("*").alias("cohorts"),
            count_if(completed >= col("capacity")).alias("seats_filled"),
            count_if(completed >= col("target_count")).alias("target_met"),
            try_divide(F.sum(completed), total_capacity).alias("completed_per_seat"),
            try_divide(F.sum("target_count"), total_capacity).alias("target_per_seat"),
        )
    )


def deadline_rush(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each family's cumulative share of completions by days before the deadline, using closed cohorts.

    Use it to judge whether a red status two weeks before the deadline is a cause for concern.
    """
    data = Admissions(spark, source, settings)
    closed_products = product_families(data, "apply_end_date").filter(
        to_date("apply_end_date") < settings.today
    )
    daily_counts = (
        lookup_join(user_completions(data), closed_products, "product_id")
        .groupBy(
            "family_code",
            days_between("completed_at", "apply_end_date").alias("days_before"),
        )
        .agg(count("*").alias("completions"))
    )
    family_window = Window.partitionBy("family_code")
    cumulative_count = F.sum("completions").over(
        family_window.orderBy(desc("days_before"))
    )
    return daily_counts.withColumn(
        "cumulative_share", cumulative_count / F.sum("completions").over(family_window)
    )


def family_payment_cube(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count applications and exact distinct users by family, payment type and local month, with 'ALL' for subtotals.

    Each cell's users are stored as bit masks, which are ORed into the subtotals without double counting.
    """
    dimensions = {
        "family_code": col("family_code"),
        "payment": coalesce(lower("payment_type"), lit("unknown")),
        "local_month": coalesce(
            to_year_month(local_date("created_at", settings)), lit("unknown")
        ),
    }
    user_bit = bit_mask("user_id")
    user_masks = {
        "users": user_bit,
        "submitted_users": when(is_submitted(), user_bit).otherwise(0),
        "cancelled_users": when(is_cancelled(), user_bit).otherwise(0),
    }
    derived_columns = {
        **dimensions,
        **user_masks,
        "block": block_index("user_id"),
        "applications": lit(1),
    }
    df = family_applications(Admissions(spark, source, settings)).withColumns(
        derived_columns
    )
    application_count = F.sum("applications").alias("applications")
    merge_aggs = [application_count, *(bit_or(name).alias(name) for name in user_masks)]
    # Repartition by block so that the 8x row expansion for the subtotals is aggregated without another shuffle.
    cells = df.groupBy(*dimensions, "block").agg(*merge_aggs).repartition("block")
    for dimension in dimensions:
        cells = cells.withColumn(dimension, explode(array(dimension, lit("ALL"))))
    user_counts = [F.sum(bit_count(name)).alias(name) for name in user_masks]
    return (
        cells.groupBy(*dimensions, "block")
        .agg(*merge_aggs)
        .groupBy(*dimensions)
        .agg(application_count, *user_counts)
    )
