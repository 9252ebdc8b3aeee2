"""Impute missing heights from girth, species and site."""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.values import (
    MAX_HEIGHT_M,
    has_plausible_girth,
    has_plausible_height,
)
from treeline.models.features import (
    TYPICAL_HEIGHT_M,
    FitResult,
    in_split,
    linear_predictor,
    log_girth,
    log_height,
    with_smoothed_group_means,
    with_split,
    assemble_features,
)
from treeline.schemas import HEIGHT
from treeline.sources.datasets import load_register
from treeline.sources.scratch import materialize

logger = logging.getLogger(__name__)

MIN_PREDICTION_M = 0.1

# Categorical columns that offset the global fit, with their prior weights as pseudo-counts.
_GROUP_PRIOR_WEIGHTS = {"espece": 0.5, "domanialite": 20}


def impute_heights(records: DataFrame) -> FitResult:
    """Predict the height of every record with a plausible girth.

    Fits a global regression of ln(height) on ln(girth), then adds the mean residuals by species
    and by land category, in that order. The metrics are the test set mean absolute errors of
    the model and of a baseline that always predicts the median training height.
    """
    known_height = F.when(has_plausible_height(), F.col(HEIGHT))
    trees = records.filter(has_plausible_girth()).withColumn(
        "known_height", known_height
    )
    trees = with_split(trees, "known_height", "impute")
    trees = trees.withColumns({"girth": log_girth(), "label": log_height()})
    train_df = assemble_features(trees.filter(in_split("train")), ["girth"])
    estimate = F.lit(0.0)
    if not train_df.isEmpty():
        model = LinearRegression(regParam=1e-3, solver="normal").fit(train_df)
        estimate = linear_predictor(["girth"], model.coefficients, model.intercept)
    for key, prior_weight in _GROUP_PRIOR_WEIGHTS.items():
        offset_col = f"{key}_shift"
        trees = with_smoothed_group_means(
            trees, key, {offset_col: F.col("label") - estimate}, prior_weight
        )
        estimate += F.col(offset_col)

    height = TYPICAL_HEIGHT_M * F.exp(estimate)
    clipped_height = F.least(
        F.greatest(height, F.lit(MIN_PREDICTION_M)), F.lit(MAX_HEIGHT_M)
    )
    predictions = materialize(
        trees.select(
            "record_id",
            "role",
            "known_height",
            clipped_height.alias("predicted_height"),
        )
    )
    metrics = _compute_error_metrics(predictions)
    logger.info("height model on the test records: %s", metrics)
    return FitResult(predictions, metrics)


def height_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the height of trees whose recorded height is missing or implausible."""
    return impute_heights(load_register(spark, data_dir)).predictions


def _compute_error_metrics(predictions: DataFrame) -> dict[str, float | None]:
    known_height = F.col("known_height")
    median = (
        predictions.filter(in_split("train"))
        .agg(F.percentile_approx(known_height, 0.5))
        .first()[0]
    )
    metrics_df = predictions.filter(in_split("test")).agg(
        F.count("*").alias("test_records"),
        F.avg(F.abs(F.col("predicted_height") - known_height)).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.lit(median) - known_height)).alias("baseline_error"),
    )
    return metrics_df.first().asDict()
