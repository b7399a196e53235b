"""Predict application completion, return after inactivity, and final cohort submission counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expm1,
    lag,
    lead,
    lit,
    log,
    log1p,
    lower,
    to_date,
    unix_date,
    when,
)

from intakeboard.functions.rules import null_to_false, is_submitted, all_not_null
from intakeboard.functions.times import (
    DAY,
    HOUR,
    days_between,
    elapsed_time,
    hours_interval,
    timestamp_ntz_lit,
)
from intakeboard.models.fitting import (
    clip_feature,
    fit_and_score,
    threshold_features,
    training_end_date,
)
from intakeboard.operators.applicants import cohort_applications, counted_applications
from intakeboard.operators.joins import count_distinct_users, lookup_join
from intakeboard.operators.progress import ranked_steps
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source

# The common values of payment_type.
PAYMENT_TYPES = ("gov_funding", "self_pay", "deferred", "employer")
FIRST_DAY_HOURS = 24
RETURN_WITHIN_DAYS = 28
OPENING_DAYS = 14


def completion_propensity(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict the probability that an application is eventually submitted, based on its first day of activity.

    Trains on cohorts that closed during the training period and scores the applications of all later cohorts.
    """
    data = Admissions(spark, source, settings)
    step_counts = data.steps.groupBy("product_id").agg(count("*").alias("funnel_steps"))
    products = (
        data.products.filter(all_not_null("apply_end_date"))
        .drop("product_name")
        .join(step_counts, "product_id", "left")
    )
    first_day_activity = (
        lookup_join(
            _activity_events(data),
            data.applications.select("application_id", "created_at"),
            "application_id",
        )
        .filter(col("at") <= col("created_at") + hours_interval(FIRST_DAY_HOURS))
        .groupBy("application_id")
        .agg(*_activity_aggregates(), F.max("at").alias("last_at"))
    )
    examples = (
        lookup_join(
            cohort_applications(data).filter(all_not_null("created_at")),
            products,
            "product_id",
        )
        .join(first_day_activity, "application_id", "left")
        .withColumns(
            {
                "submitted": null_to_false(is_submitted()),
                "closed": _ends_before(settings.today),
            }
        )
    )
    features = {
        **_payment_features(),
        **threshold_features("steps", col("steps"), (1, 2, 3, 5)),
        **threshold_features("forms", col("forms"), (1, 2, 4)),
        **threshold_features("funnel_steps", col("funnel_steps"), (1, 4, 5, 6)),
        **threshold_features(
            "days_left", days_between("created_at", "apply_end_date"), (1, 3, 7, 14)
        ),
        **threshold_features("progress", col("progress"), (0.5, 0.75, 1)),
        **threshold_features(
            "last_hour", elapsed_time("created_at", "last_at", HOUR), (1, 6)
        ),
    }
    output_cols = ["application_id", "product_id", "closed", "submitted"]
    model_folder = destination and f"{destination}/completion_model"
    is_training = _ends_before(training_end_date(settings))
    scored = fit_and_score(
        examples,
        output_cols,
        features,
        col("submitted"),
        is_training,
        "binomial",
        model_folder,
    )
    return scored.withColumnRenamed("prediction", "probability")


def stall_return_model(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """For each stall (a week without a form), predict the probability of another form within four weeks of the last.

    `came_back` is null until those four weeks have elapsed. Scoring starts a month after training ends, so that no
    training label window overlaps the scoring period.
    """
    data = Admissions(spark, source, settings)
    idle_days = settings.idle_limit_days
    day = col("last_active_date")
    daily_activity = (
        _activity_events(data)
        .groupBy("application_id", to_date("at").alias("last_active_date"))
        .agg(*_activity_aggregates())
    )
    date_window = Window.partitionBy("application_id").orderBy(unix_date(day))
    feature_window = date_window.rangeBetween(Window.unboundedPreceding, idle_days)
    form_days = daily_activity.select(
        "application_id",
        day,
        col("forms").alias("forms_that_day"),
        F.sum("forms").over(feature_window).alias("forms"),
        F.max("progress").over(feature_window).alias("progress"),
        F.sum("steps")
        .over(date_window.rangeBetween(1, idle_days))
        .alias("steps_since"),
    ).filter(col("forms_that_day") > 0)
    gap_cols = {
        "pause": datediff(lead(day).over(date_window), day),
        "earlier_pause": datediff(day, lag(day).over(date_window)),
    }
    is_training = day < training_end_date(settings)
    is_scored = (day >= settings.month_start(-1)) & (
        days_between(day, settings.today) > idle_days
    )
    is_label_mature = days_between(day, settings.today) > RETURN_WITHIN_DAYS
    applications = lookup_join(
        counted_applications(data),
        data.products.drop("product_name"),
        "product_id",
        "left",
    )
    examples = (
        form_days.withColumns(gap_cols)
        .filter(~null_to_false(col("pause") <= idle_days))
        .filter(is_training | is_scored)
        .join(applications, "application_id")
        .withColumn(
            "came_back",
            when(is_label_mature, null_to_false(col("pause") <= RETURN_WITHIN_DAYS)),
        )
    )
    features = {
        **_payment_features(),
        **threshold_features(
            "days_left", days_between(day, "apply_end_date"), (5, 8, 11, 15, 22)
        ),
        **threshold_features("age", days_between("created_at", day), (1, 4)),
        **threshold_features("earlier_pause", col("earlier_pause"), (1, 7)),
        **threshold_features("forms", col("forms"), (2, 4)),
        **threshold_features("steps_since", col("steps_since"), (1, 2)),
        **threshold_features("progress", col("progress"), (0.1, 0.4, 0.6, 0.8, 1)),
    }
    output_cols = ["application_id", "last_active_date", "came_back"]
    model_folder = destination and f"{destination}/return_model"
    scored = fit_and_score(
        examples,
        output_cols,
        features,
        col("came_back"),
        is_training,
        "binomial",
        model_folder,
    )
    return scored.withColumnRenamed("prediction", "probability")


def cohort_outcome_forecast(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast each cohort's final number of submitting users from its first two weeks.

    Cohort sizes differ by orders of magnitude, so the regression is fitted on a log scale.
    """
    data = Admissions(spark, source, settings)
    is_old_enough = col("apply_start_date") <= timestamp_ntz_lit(
        settings.as_of - timedelta(days=OPENING_DAYS)
    )
    products = data.products.filter(all_not_null("apply_end_date")).filter(
        is_old_enough
    )
    horizons = products.select(
        "product_id",
        (col("apply_start_date") + hours_interval(24 * OPENING_DAYS)).alias("horizon"),
    )
    applications = lookup_join(cohort_applications(data), horizons, "product_id")
    is_early = col("created_at") < col("horizon")
    user_counts = count_distinct_users(
        applications,
        ["product_id"],
        submitted_users=is_submitted(),
        early_users=is_early,
        second_week_users=is_early
        & (col("created_at") >= col("horizon") - hours_interval(12 * OPENING_DAYS)),
    )
    early_activity = (
        lookup_join(
            _activity_events(data), applications.filter(is_early), "application_id"
        )
        .filter(col("at") < col("horizon"))
        .groupBy("product_id")
        .agg(
            *_activity_aggregates(), count_if(col("progress") == 1).alias("last_steps")
        )
    )
    examples = (
        products.join(user_counts, "product_id", "left")
        .join(early_activity, "product_id", "left")
        .fillna(0)
        .withColumn("closed", _ends_before(settings.today))
    )
    features = {
        **{
            name: log1p(name)
            for name in (
                "early_users",
                "second_week_users",
                "steps",
                "forms",
                "last_steps",
            )
        },
        "window": log(
            clip_feature(
                elapsed_time("apply_start_date", "apply_end_date", DAY),
                OPENING_DAYS,
                90,
            )
        ),
    }
    output_cols = ["product_id", "closed", "submitted_users"]
    model_folder = destination and f"{destination}/outcome_model"
    is_training = _ends_before(training_end_date(settings))
    scored = fit_and_score(
        examples,
        output_cols,
        features,
        log1p("submitted_users"),
        is_training,
        "gaussian",
        model_folder,
    )
    return scored.select(
        *output_cols, expm1(clip_feature("prediction", 0, 50)).alias("forecast")
    )


def _activity_events(data: Admissions) -> DataFrame:
    """Return timestamped form and step submissions. Known steps include their funnel `progress`, as a fraction up to 1."""
    steps = ranked_steps(data).select(
        "step_id", (col("stage") / col("stages")).alias("progress")
    )
    submissions = lookup_join(data.submissions, steps, "step_id", "left").select(
        "application_id",
        col("created_at").alias("at"),
        lit(True).alias("is_step"),
        "progress",
    )
    forms = data.forms.select("application_id", "submitted_at", lit(False), lit(None))
    return submissions.union(forms).filter(all_not_null("application_id", "at"))


def _activity_aggregates() -> list[Column]:
    """Return the step count, form count and maximum progress aggregates for `_activity_events`."""
    return [
        count_if("is_step").alias("steps"),
        count_if(~col("is_step")).alias("forms"),
        F.max("progress").alias("progress"),
    ]


def _payment_features() -> dict[str, Column]:
    return {
        payment_type: null_to_false(lower("payment_type") == payment_type)
        for payment_type in PAYMENT_TYPES
    }


def _ends_before(day: date) -> Column:
    return to_date("apply_end_date") < day
