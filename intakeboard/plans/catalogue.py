"""Product catalogue queries: plan matching, report exclusions, name drift, recruiting calendar and cohort lineage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from intakeboard.functions.grading import red_below
from intakeboard.functions.names import (
    extract_digits,
    parse_intake_number,
    replace_intake_number,
    series_key,
)
from intakeboard.functions.rules import (
    has_allowed_name,
    has_course_started,
    has_closed,
    has_opened,
)
from intakeboard.functions.times import timestamp_ntz_lit
from intakeboard.operators.applicants import cohort_applications
from intakeboard.operators.cohorts import (
    funded_product_ids,
    named_cohorts,
    open_products,
)
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.ordering import with_window_measures, row_number, running_sum
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize


def family_plan_match(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each product's matching families and assigned plan, to help detect unmatched or ambiguous names."""
    data = Admissions(spark, source, settings)
    families = data.families
    plan_cols = families.first_match(
        "product_name", "family_code", "target_count", "capacity"
    )
    return data.products.withColumns(plan_cols).select(
        "product_id",
        families.all_codes("product_name").alias("matched_families"),
        *plan_cols,
        red_below(settings.bands).alias("red_below"),
        families.stall_offset("product_name").alias("stall_offset"),
    )


def cohort_exclusion_reasons(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first rule that excludes each product from today's report, or 'reported' if none applies."""
    data = Admissions(spark, source, settings)
    now = timestamp_ntz_lit(settings.as_of)
    products = data.products
    for flag_col, get_products in {
        "funded": funded_product_ids,
        "kept": open_products,
        "named": named_cohorts,
    }.items():
        products = products.join(
            get_products(data).select("product_id", lit(True).alias(flag_col)),
            "product_id",
            "left",
        )
    exclusion_reason = (
        when(
            isnull("apply_start_date")
            | isnull("apply_end_date")
            | isnull("service_start_date"),
            "undated",
        )
        .when(~has_opened(now), "not_yet_open")
        .when(has_closed(now, settings), "closed")
        .when(has_course_started(now), "course_started")
        .when(~has_allowed_name(settings), "blocked_name")
        .when(isnull("funded"), "unfunded")
        .when(isnull("kept"), "same_name")
        .when(isnull("named"), "no_applicants")
        .otherwise("reported")
    )
    return products.select("product_id", exclusion_reason.alias("verdict"))


def product_name_drift(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return denormalized product names on applications that differ from the catalogue name.

    The report uses the denormalized name, so a rename that changes the intake number or the family also changes the
    cohort's predecessor or plan.
    """
    data = Admissions(spark, source, settings)
    name_stats = data.applications.groupBy(
        "product_id", col("product_name").alias("copied_name")
    ).agg(
        count("*").alias("applications"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    catalogue = data.products.select(
        "product_id", col("product_name").alias("catalogue_name")
    )
    copied_name = col("copied_name")
    catalogue_name = coalesce("catalogue_name", lit(""))
    return (
        lookup_join(name_stats, catalogue, "product_id")
        .filter(
            copied_name.isNotNull() & ~copied_name.eqNullSafe(col("catalogue_name"))
        )
        .select(
            "product_id",
            "copied_name",
            "catalogue_name",
            "applications",
            "first_at",
            "last_at",
            (extract_digits(copied_name) != extract_digits(catalogue_name)).alias(
                "changes_number"
            ),
            (
                ~data.families.code(copied_name).eqNullSafe(
                    data.families.code(catalogue_name)
                )
            ).alias("changes_family"),
        )
    )


def recruiting_calendar(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    months_back: int = 12,
    months_ahead: int = 2,
) -> DataFrame:
    """Return counts of open, opening and closing cohorts per family and day, plus the days since any was open.

    The calendar covers whole months around the current one. Each product emits one open event and one close event,
    so the cost is independent of the length of its application window.
    """
    data = Admissions(spark, source, settings)
    first_day = settings.month_start(-months_back)
    last_day = settings.month_start(months_ahead + 1) - timedelta(days=1)
    start = to_date("apply_start_date")
    end = to_date("apply_end_date")
    products = data.products.filter(
        has_allowed_name(settings) & (start <= end) & (end >= first_day)
    )
    open_event = struct(
        greatest(start, lit(first_day)).alias("calendar_date"), lit(True).alias("opens")
    )
    close_event = struct(end.alias("calendar_date"), lit(False).alias("opens"))
    event_counts = (
        products.withColumn(
            "family_code", explode(data.families.all_codes("product_name"))
        )
        .select(
            "family_code", start.alias("start"), inline(array(open_event, close_event))
        )
        .groupBy("family_code", "calendar_date")
        .agg(
            count_if("opens").alias("entering"),
            count_if(col("opens") & (col("start") >= first_day)).alias("opening"),
            count_if(~col("opens")).alias("closing"),
        )
    )
    day_offsets = explode(sequence(lit(0), lit((last_day - first_day).days))).alias(
        "day"
    )
    date_spine = data.table("course_family").select("family_code", day_offsets)
    cumulative_window = Window.partitionBy("family_code").orderBy("day")
    open_count = F.sum(col("entering") - col("closing")).over(cumulative_window) + col(
        "closing"
    )
    last_open_day = F.max(
        when(col("open_products") > 0, col("day")).otherwise(-1)
    ).over(cumulative_window)
    return (
        date_spine.withColumn("calendar_date", date_add(lit(first_day), "day"))
        .join(event_counts, ["family_code", "calendar_date"], "left")
        .fillna(0)
        .withColumn("open_products", open_count)
        .withColumn("gap_days", (col("day") - last_open_day).cast("bigint"))
        .select(
            "family_code",
            "calendar_date",
            "open_products",
            "opening",
            "closing",
            "gap_days",
        )
    )


def cohort_lineage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each product's lineage of previous intakes: predecessor, root, depth and cumulative application count.

    A lineage is a run of consecutive intake numbers within one name series. The gaps-and-islands approach needs two
    window passes regardless of depth, whereas recursive traversal would need one join per level.
    """
    data = Admissions(spark, source, settings)
    application_counts = (
        cohort_applications(data)
        .groupBy("product_id")
        .agg(count("*").alias("applications"))
    )
    intake = col("intake")
    products = materialize(
        data.products.withColumn("intake", parse_intake_number("product_name"))
        .join(application_counts, "product_id", "left")
        .select(
            "product_id",
            "intake",
            series_key("product_name").alias("series"),
            (
                col("product_name") == replace_intake_number("product_name", intake)
            ).alias("is_unpadded"),
            coalesce("applications", lit(0)).alias("applications"),
        )
    )
    # Per series and intake, only the lowest product_id with an unpadded intake number can be a predecessor.
    eligible = products.filter(col("is_unpadded") & (intake >= 1))
    ancestors = eligible.groupBy("series", "intake").agg(
        F.min("product_id").alias("ancestor_id"),
        min_by("applications", "product_id").alias("applications"),
    )
    ranked = with_window_measures(
        ancestors, ["series"], ["intake"], sample_from=eligible, rank=row_number()
    )
    islands = materialize(ranked.withColumn("run", intake - col("rank")))
    roots = islands.groupBy("series", "run").agg(
        min_by("ancestor_id", "intake").alias("root_id")
    )
    lineages = with_window_measures(
        islands,
        ["series", "run"],
        ["intake"],
        length=row_number(),
        gathered=running_sum("applications"),
    )
    predecessors = lookup_join(lineages, roots, ["series", "run"]).select(
        "series",
        (intake + 1).alias("intake"),
        "ancestor_id",
        "root_id",
        "length",
        "gathered",
    )
    return lookup_join(products, predecessors, ["series", "intake"], "left").select(
        "product_id",
        col("ancestor_id").alias("prev_product_id"),
        coalesce("root_id", "product_id").alias("root_product_id"),
        coalesce("length", lit(0)).alias("depth"),
        "applications",
        (col("applications") + coalesce("gathered", lit(0))).alias(
            "lineage_applications"
        ),
    )
