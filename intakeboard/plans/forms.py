"""Form submission queries: drop-off points, recovery from inactivity and paths to submission."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    max_by,
    size,
    struct,
    substr,
    to_date,
    try_divide,
    when,
    zip_with,
)

from intakeboard.functions.rules import (
    APPLYING,
    null_to_false,
    is_idle,
    is_submitted,
    all_not_null,
    normalized_status,
)
from intakeboard.functions.times import MINUTE, days_between, elapsed_time
from intakeboard.operators.applicants import cohort_applications, family_applications
from intakeboard.operators.chains import absorption_probabilities
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.ordering import (
    last_non_null_before,
    next_row,
    with_window_measures,
    top_n_per_group,
)
from intakeboard.operators.progress import latest_forms
from intakeboard.operators.routes import get_top_routes
from intakeboard.operators.stalls import collect_form_dates
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize

PATH_SEPARATOR = " > "
_FORM_ORDER = ["submitted_at", "form_id"]


def latest_form_per_application(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each application's latest form by form_id, matching the report's selection.

    `hides_newer` flags cases where a late-arriving row is selected over a form with a more recent timestamp.
    """
    forms = Admissions(spark, source, settings).forms.filter(
        all_not_null("application_id")
    )
    latest = forms.groupBy("application_id").agg(
        max_by(struct("form_id", "title", "submitted_at"), "form_id").alias("form"),
        count("*").alias("forms"),
        F.max("submitted_at").alias("newest_at"),
    )
    return latest.select(
        "application_id",
        "form.*",
        "forms",
        days_between("form.submitted_at", settings.today).alias("idle_days"),
        "newest_at",
        (~col("newest_at").eqNullSafe(col("form.submitted_at"))).alias("hides_newer"),
    )


def stall_form_hotspots(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 3,
) -> DataFrame:
    """Return the top forms per cohort, ranked by how many in-progress applications went idle after them."""
    data = Admissions(spark, source, settings)
    idle_forms = latest_forms(data).filter(
        is_idle("last_form_at", settings.today, settings)
    )
    title_stats = materialize(
        cohort_applications(data)
        .filter(normalized_status() == APPLYING)
        .join(idle_forms.filter(all_not_null("last_form_title")), "application_id")
        .groupBy("product_id", col("last_form_title").alias("title"))
        .agg(
            count("*").alias("applications"),
            avg(days_between("last_form_at", settings.today)).alias("mean_idle_days"),
        )
    )
    totals = title_stats.groupBy("product_id").agg(
        F.sum("applications").alias("silent")
    )
    hotspots = top_n_per_group(
        title_stats, "product_id", [desc("applications"), "title"], top, "title_rank"
    )
    share = (col("applications") / col("silent")).alias("share")
    return hotspots.join(totals, "product_id").select(
        "product_id", "title_rank", "title", "applications", share, "mean_idle_days"
    )


def stall_recovery(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    idle_limits: Sequence[int] = (3, 7, 14, 30),
) -> DataFrame:
    """Backtest the stall rule per family and idle limit.

    Count the inactivity periods that exceeded the limit, and how many of them ended with another form submission.
    """
    data = Admissions(spark, source, settings)
    form_dates = collect_form_dates(
        data.forms.filter(to_date("submitted_at") <= settings.today)
    )
    gap_days = zip_with(F.slice("dates", 2, size("dates")), "dates", datediff)
    idle_limit = col("idle_limit")
    per_application = (
        form_dates.join(family_applications(data), "application_id")
        .withColumns(
            {
                "pauses": gap_days,
                "ongoing": days_between(array_max("dates"), settings.today),
            }
        )
        .withColumn("idle_limit", explode(lit(list(idle_limits))))
        .withColumn("resumed", size(F.filter("pauses", lambda gap: gap > idle_limit)))
        .withColumn(
            "silences", col("resumed") + (col("ongoing") > idle_limit).cast("int")
        )
    )
    return (
        per_application.groupBy("family_code", "idle_limit")
        .agg(
            F.sum("silences").alias("silences"),
            F.sum("resumed").alias("resumed"),
            count_if(col("silences") > 0).alias("applications"),
        )
        .withColumn("recovery_rate", try_divide("resumed", "silences"))
    )


def form_before_step(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each step submission to its application's most recent form as of the submission time.

    This as-of join unions forms and step submissions into one timeline and forward-fills the latest form, avoiding a
    many-to-many join within each application.
    """
    data = Admissions(spark, source, settings)
    forms = data.forms.filter(all_not_null("application_id", "submitted_at")).select(
        "application_id",
        col("submitted_at").alias("at"),
        lit(False).alias("is_step"),
        col("form_id").alias("id"),
        "title",
    )
    steps = data.submissions.dropna().select(
        "application_id", "created_at", lit(True), "step_id", lit(None)
    )
    timeline = with_window_measures(
        forms.union(steps.distinct()),
        ["application_id"],
        ["at", "is_step", "id"],
        sample_from=forms.union(steps),
        form=last_non_null_before(when(~col("is_step"), struct("id", "title", "at"))),
    )
    return timeline.filter("is_step").select(
        "application_id",
        col("id").alias("step_id"),
        col("at").alias("created_at"),
        col("form.id").alias("form_id"),
        "form.title",
        elapsed_time("form.at", "at", MINUTE).alias("minutes_since_form"),
    )


def form_paths(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    top: int = 20,
) -> DataFrame:
    """Return the most common form paths per family, with total and submitted application counts."""
    data = Admissions(spark, source, settings)
    forms = with_window_measures(
        _get_valid_forms(data),
        ["application_id"],
        _FORM_ORDER,
        prior_title=last_non_null_before(col("title")),
    )
    title_changes = forms.filter(~col("title").eqNullSafe(col("prior_title")))
    path_segments = title_changes.select(
        "application_id",
        *_FORM_ORDER,
        concat(lit(PATH_SEPARATOR), "title").alias("text"),
    )
    applications = family_applications(data).select(
        "application_id", "family_code", is_submitted().alias("submitted")
    )
    return get_top_routes(path_segments, _FORM_ORDER, applications, top).select(
        "family_code",
        col("place").alias("path_rank"),
        substr("text", lit(len(PATH_SEPARATOR) + 1)).alias("form_path"),
        "applications",
        "submitted",
    )


def form_completion_chance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return, per cohort and form, the probability that an application at that form is eventually submitted.

    Observed form-to-form transitions are modelled as an absorbing Markov chain that terminates after an application's
    last form.
    """
    data = Admissions(spark, source, settings)
    forms = with_window_measures(
        _get_valid_forms(data),
        ["application_id"],
        _FORM_ORDER,
        following=next_row("title"),
    )
    applications = cohort_applications(data).withColumn(
        "submitted", null_to_false(is_submitted())
    )
    transitions = materialize(
        lookup_join(forms, applications, "application_id")
        .groupBy(
            "product_id",
            col("title").alias("state"),
            col("following.title").alias("next_state"),
            (col("following").isNull() & col("submitted")).alias("success"),
        )
        .agg(
            count("*").alias("weight"),
            F.min("application_id").alias("walk"),
            F.min("form_id").alias("form_id"),
        )
    )
    probabilities = absorption_probabilities(
        transitions.withColumn("first_seen", struct("walk", "form_id")), "product_id"
    )
    return probabilities.withColumnRenamed("state", "title")


def _get_valid_forms(data: Admissions) -> DataFrame:
    return data.forms.filter(all_not_null("application_id", "title", "submitted_at"))
