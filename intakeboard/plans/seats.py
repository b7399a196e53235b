"""Seat allocation for recruiting cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from intakeboard.functions.rules import null_to_false, is_submitted, all_not_null
from intakeboard.operators.cohorts import open_products
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.ordering import with_window_measures, row_number
from intakeboard.operators.progress import user_completions
from intakeboard.operators.scope import filter_by_cohorts_and_applications
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize, release_materialized

_QUEUE_ORDER = ["completed_at", "user_id"]


def seat_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate open cohorts' seats in completion order, with at most one seat per user across all cohorts.

    Each user who completed an application to an open cohort with a course family is 'seated', 'seated_elsewhere' or
    'waiting'. `place` ranks a cohort's seated users and its waiting list separately. Ties are broken by the lower
    user_id, then the lower product_id.
    """
    data = Admissions(spark, source, settings)
    products = open_products(data).withColumns(
        data.families.first_match("product_name", "capacity")
    )
    cohorts = materialize(
        products.select("product_id", "capacity").filter(all_not_null("capacity"))
    )
    completions = user_completions(
        filter_by_cohorts_and_applications(data, cohorts, is_submitted())
    )
    candidates = materialize(lookup_join(completions, cohorts, "product_id"))

    seats = _assign_seats(candidates).select("user_id", col("product_id").alias("seat"))
    outcome = when(isnull("seat"), "waiting").when(
        col("seat") == col("product_id"), "seated"
    )
    outcomes = lookup_join(candidates, seats, "user_id", "left").withColumn(
        "outcome", outcome.otherwise("seated_elsewhere")
    )
    ranked = with_window_measures(
        materialize(outcomes),
        ["product_id", "outcome"],
        _QUEUE_ORDER,
        place=row_number(),
    )
    place = when(col("outcome") != "seated_elsewhere", col("place")).alias("place")
    return ranked.select("product_id", "user_id", "completed_at", "outcome", place)


def _assign_seats(candidates: DataFrame) -> DataFrame:
    """Return the candidates assigned a seat by deferred acceptance (Gale and Shapley, 1962).

    In each round, every user proposes to their earliest-completed cohort that has not rejected them. An oversubscribed
    cohort rejects all candidates ranked at or after the first proposal over capacity. Users and cohorts both prefer
    earlier completions, so the stable matching is unique and equals the result of assigning candidates sequentially.
    """
    eligible = candidates.filter("capacity > 0")
    first_choice = F.min(struct("completed_at", "product_id", "capacity")).alias(
        "first"
    )
    while True:
        proposals = materialize(
            eligible.groupBy("user_id").agg(first_choice).select("user_id", "first.*")
        )
        ranked = with_window_measures(
            proposals, ["product_id"], _QUEUE_ORDER, place=row_number()
        )
        first_rejected = ranked.filter(col("place") == col("capacity") + 1)
        cutoffs = materialize(
            first_rejected.select("product_id", struct(*_QUEUE_ORDER).alias("limit"))
        )
        if cutoffs.isEmpty():
            return proposals
        remaining = lookup_join(eligible, cutoffs, "product_id", "left").filter(
            ~null_to_false(struct(*_QUEUE_ORDER) >= col("limit"))
        )
        eligible, prev_eligible = materialize(remaining.drop("limit")), eligible
        release_materialized(prev_eligible, proposals, cutoffs)
