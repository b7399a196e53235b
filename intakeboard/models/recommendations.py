"""Recommend course families to past applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_set,
    desc,
    explode,
    lit,
    sort_array,
    to_date,
    to_json,
    when,
)

from intakeboard.models.fitting import training_end_date
from intakeboard.operators.applicants import counted_applications
from intakeboard.operators.joins import lookup_join
from intakeboard.operators.ordering import top_n_per_group
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize


def next_family_recommendation(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    choices: int = 2,
) -> DataFrame:
    """Recommend to each applicant from the training period the top-scoring families they have not applied to.

    A candidate family's score is the share of another family's applicants who also applied to the candidate, averaged
    over the families in the user's history. Users with the same history get the same recommendations, so these are
    computed once per distinct history.
    """
    data = Admissions(spark, source, settings)
    products = data.products.select(
        "product_id", data.families.code("product_name").alias("tried")
    ).dropna()
    is_training = to_date("created_at") < training_end_date(settings)
    past_applications = lookup_join(
        counted_applications(data).filter(is_training), products, "product_id"
    )
    user_histories = materialize(
        past_applications.groupBy("user_id").agg(
            sort_array(collect_set("tried")).alias("history")
        )
    )

    all_codes = lit([family.family_code for family in data.families]).cast(
        "array<string>"
    )
    candidates = (
        user_histories.groupBy("history")
        .count()
        .withColumn("tried", explode("history"))
        .withColumn("family_code", explode(all_codes))
        .withColumn("also_tried", array_contains("history", col("family_code")))
    )
    share = F.sum(when(col("also_tried"), col("count")).otherwise(0)) / F.sum("count")
    affinities = candidates.groupBy("tried", "family_code").agg(share.alias("share"))
    scores = (
        lookup_join(
            candidates.filter(~col("also_tried")), affinities, ["tried", "family_code"]
        )
        .groupBy("history", "family_code")
        .agg(F.round(avg("share"), 12).alias("score"))
    )
    top_families = top_n_per_group(
        scores, "history", [desc("score"), "family_code"], choices, "choice"
    )
    join_key = to_json("history")
    recommendations = lookup_join(
        user_histories.withColumn("history", join_key),
        top_families.withColumn("history", join_key),
        "history",
    )
    return recommendations.select(
        "user_id", col("choice").cast("int"), "family_code", "score"
    )
