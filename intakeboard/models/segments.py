"""Cluster applicants into behavioural segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
    row_number,
    stddev_pop,
    when,
)

from intakeboard.functions.rules import is_cancelled, is_submitted
from intakeboard.operators.joins import lookup_join
from intakeboard.session import run_concurrently
from intakeboard.settings import DEFAULT_SETTINGS, Settings
from intakeboard.sources.admissions import Admissions, Source
from intakeboard.sources.folders import materialize

COUNTS = ["applications", "submitted", "cancelled", "steps_done", "forms"]
RESTARTS = 3
TOLERANCE = 0.01


def applicant_segments(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    count: int = 5,
) -> DataFrame:
    """Return each applicant's five behaviour counts and the `segment` assigned by k-means.

    Most applicants have the same counts as many others. Clustering therefore runs on the distinct combinations,
    weighted by number of applicants, which gives the same optimum from far fewer rows.
    """
    applicants = materialize(_behaviour_counts(Admissions(spark, source, settings)))
    combinations = materialize(
        applicants.groupBy(COUNTS).agg(F.count("*").alias("people"))
    )
    if combinations.count() <= count:
        rank = row_number().over(Window.orderBy(*COUNTS))
        segments = combinations.select(*COUNTS, (rank - 1).alias("segment"))
    else:
        segments = _fill_empty_segments(
            _run_kmeans(_add_scaled_features(combinations, applicants), count), count
        )
    return lookup_join(applicants, segments, COUNTS).select(
        "user_id", *COUNTS, "segment"
    )


def _behaviour_counts(data: Admissions) -> DataFrame:
    """Count each applicant's applications (total, submitted and cancelled), distinct submitted steps, and forms."""
    step_counts = data.submissions.groupBy("application_id").agg(
        count_distinct("step_id").alias("steps_done")
    )
    form_counts = data.forms.groupBy("application_id").agg(F.count("*").alias("forms"))
    per_user = (
        data.applications.join(step_counts, "application_id", "left")
        .join(form_counts, "application_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("applications"),
            count_if(is_submitted()).alias("submitted"),
            count_if(is_cancelled()).alias("cancelled"),
            F.sum("steps_done").alias("steps_done"),
            F.sum("forms").alias("forms"),
        )
    )
    return data.applicants.keep(per_user).fillna(0)


def _add_scaled_features(combinations: DataFrame, applicants: DataFrame) -> DataFrame:
    """Add log counts scaled to unit variance over all applicants. Centring is skipped as it does not affect distances."""
    stddevs = applicants.agg(
        *(F.round(stddev_pop(log1p(name)), 12).alias(name) for name in COUNTS)
    ).first()
    scaled_cols = {
        f"scaled_{name}": log1p(name) / (stddevs[name] or 1.0) for name in COUNTS
    }
    return VectorAssembler(inputCols=list(scaled_cols), outputCol="features").transform(
        combinations.withColumns(scaled_cols)
    )


def _run_kmeans(points: DataFrame, count: int) -> DataFrame:
    """Run k-means with several seeds and return the segment assignments of the lowest-cost model."""
    params = {
        "k": count,
        "weightCol": "people",
        "predictionCol": "segment",
        "tol": TOLERANCE,
    }
    models = run_concurrently(
        points.sparkSession,
        lambda seed: KMeans(seed=seed, **params).fit(points),
        range(RESTARTS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select(*COUNTS, "segment")


def _fill_empty_segments(segments: DataFrame, count: int) -> DataFrame:
    """Fill each segment that k-means left empty with the maximum combination of the segment with the most combinations."""
    combination = array(*COUNTS)
    aggregates = [F.count("*").alias("size"), F.max(combination).alias("extreme")]
    while True:
        segment_stats = segments.groupBy("segment").agg(*aggregates).take(count)
        empty_segments = set(range(count)) - {row.segment for row in segment_stats}
        if not empty_segments:
            return segments
        to_reassign = lit(
            max(segment_stats, key=lambda row: (row.size, row.segment)).extreme
        )
        segments = segments.withColumn(
            "segment",
            when(combination == to_reassign, min(empty_segments)).otherwise(
                col("segment")
            ),
        )
