"""Score trees by their similarity to those listed as remarkable."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.values import ORDINARY, REMARKABLE
from treeline.models.features import (
    SIZE_FEATURES,
    FitResult,
    in_split,
    linear_predictor,
    with_split,
    with_size_features,
    assemble_features,
)
from treeline.sources.datasets import load_register
from treeline.sources.scratch import materialize

logger = logging.getLogger(__name__)


def score_remarkable(records: DataFrame) -> FitResult:
    """Predict the probability that each tree is remarkable, using logistic regression.

    The metric is the ROC AUC on the test set, or None if that set lacks either class.
    If the training set lacks either class, every score is 0.5.
    """
    flag = F.col("remarquable")
    label = F.when(flag == REMARKABLE, 1).when(flag == ORDINARY, 0)
    trees = with_split(records.withColumn("label", label), "label", "unlabelled")
    split_label_pairs = {
        tuple(row) for row in trees.select("role", "label").distinct().collect()
    }

    score = F.lit(0.5)
    if {("train", 0), ("train", 1)} <= split_label_pairs:
        trees = with_size_features(trees)
        estimator = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
        model = estimator.fit(
            assemble_features(trees.filter(in_split("train")), SIZE_FEATURES)
        )
        margin = linear_predictor(
            SIZE_FEATURES, model.coefficients.toArray(), model.intercept
        )
        score = 1 / (1 + F.exp(-margin))
    predictions = materialize(
        trees.select("record_id", "role", "label", score.alias("score"))
    )

    metrics = {"area_under_roc": None}
    if {("test", 0), ("test", 1)} <= split_label_pairs:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        metrics["area_under_roc"] = evaluator.evaluate(
            predictions.filter(in_split("test"))
        )
    logger.info("remarkable tree model on the test records: %s", metrics)
    return FitResult(predictions, metrics)


def remarkable_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every tree to identify unlisted candidates for inspection."""
    return score_remarkable(load_register(spark, data_dir)).predictions
