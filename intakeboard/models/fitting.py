"""Helpers for fitting, saving and applying the regression models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, isnotnull, least, lit

from intakeboard.functions.rules import null_to_false
from intakeboard.settings import Settings
from intakeboard.sources.folders import materialize, create_scratch_folder

RIDGE_PENALTY = 2.0
PRIOR_WEIGHT = 1e-3
TOLERANCE = 1e-4


def training_end_date(settings: Settings) -> date:
    """Return the exclusive end of the training period, which leaves two months for labels to mature."""
    return settings.month_start(-2)


def fit_and_score(
    examples: DataFrame,
    output_cols: Sequence[str],
    features: Mapping[str, Column],
    label: Column,
    is_training: Column,
    family: str,
    model_folder: str | None,
) -> DataFrame:
    """Fit a generalized linear model on the training examples, save it, and score the rest with the saved model.

    Training examples with identical features are aggregated into one weighted example. Features from
    `threshold_features` have a bounded number of combinations, so the cost of each iteration does not grow with the
    data. Each model is saved to a new timestamped folder under `model_folder`. Returns `output_cols` and `prediction`.
    """
    spark = examples.sparkSession
    feature_cols = {f"x_{name}": feature for name, feature in features.items()}
    derived_cols = {
        **feature_cols,
        "label": label.cast("double"),
        "is_training": is_training,
    }
    prepared = materialize(
        examples.withColumns(derived_cols).select(*output_cols, *derived_cols)
    )
    labelled = prepared.filter(col("is_training") & isnotnull("label"))
    aggregated = labelled.groupBy(*feature_cols).agg(
        avg("label").alias("label"), count("*").alias("size")
    )
    # Two low-weight pseudo-observations, labelled 0 and 1, keep the fit defined for a school with little or no history.
    zero_features = [
        lit(0).cast(prepared.schema[name].dataType) for name in feature_cols
    ]
    prior = spark.range(2, numPartitions=1).select(
        *zero_features, col("id").cast("double"), lit(PRIOR_WEIGHT)
    )
    groups = materialize(aggregated.union(prior))
    total_weight = groups.agg(F.sum("size")).first()[0]
    # Normalize the weights: Spark initializes a logistic fit closer to 0 or 1 for larger weights, and may then diverge.
    training = groups.withColumn("weight", col("size") / total_weight)

    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    penalty = RIDGE_PENALTY / total_weight
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=penalty, tol=TOLERANCE
    )
    path = f"{model_folder or create_scratch_folder(spark, 'model')}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    regression.fit(assembler.transform(training)).save(path)

    to_score = assembler.transform(prepared.filter(~col("is_training")))
    return (
        GeneralizedLinearRegressionModel.load(path)
        .transform(to_score)
        .select(*output_cols, "prediction")
    )


def clip_feature(value: Column | str, low: float, high: float) -> Column:
    """Clip a feature to [`low`, `high`] so that an outlier date or count cannot distort a linear model."""
    return least(greatest(value, lit(low)), lit(high))


def threshold_features(
    name: str, value: Column, thresholds: Sequence[float]
) -> dict[str, Column]:
    """Build one `value >= threshold` indicator per threshold, so that a linear model can weight each bin separately."""
    return {
        f"{name}_{index}": null_to_false(value >= threshold)
        for index, threshold in enumerate(thresholds)
    }
