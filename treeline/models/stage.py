"""Impute missing growth stages from size, species and site."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.values import is_non_empty
from treeline.models.features import (
    SIZE_FEATURES,
    FitResult,
    in_split,
    linear_predictor,
    with_split,
    with_size_features,
    assemble_features,
)
from treeline.operators.ranking import most_frequent_first
from treeline.sources.datasets import load_register
from treeline.sources.scratch import materialize

logger = logging.getLogger(__name__)


def predict_stages(records: DataFrame) -> FitResult:
    """Predict the growth stage of every record using multinomial logistic regression.

    Each stage in the training set is a class. The metrics are the test set accuracies of the
    model and of a majority-class baseline. Predictions are null if the training set is empty.
    """
    known_stage = F.col("known_stage")
    stage = F.when(is_non_empty("stadedeveloppement"), F.col("stadedeveloppement"))
    trees = with_split(
        records.withColumn("known_stage", stage), "known_stage", "impute"
    )
    stage_counts = trees.filter(in_split("train")).groupBy(known_stage).count()
    sorted_counts = stage_counts.orderBy(
        *most_frequent_first("count", "known_stage")
    ).collect()
    stages = F.lit([row.known_stage for row in sorted_counts]).cast("array<string>")

    predicted_index = F.lit(0)
    if len(sorted_counts) > 1:
        trees = with_size_features(
            trees.withColumn("label", F.array_position(stages, known_stage) - 1)
        )
        train_df = trees.filter(in_split("train"))
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=30, tol=1e-4
        )
        model = estimator.fit(assemble_features(train_df, SIZE_FEATURES))
        class_params = zip(
            model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        )
        margins = F.array(
            *(linear_predictor(SIZE_FEATURES, *params) for params in class_params)
        )
        predicted_index = (
            F.array_position(margins, F.array_max(margins)).cast("int") - 1
        )
    predicted_stage = F.get(stages, predicted_index).alias("predicted_stage")
    predictions = materialize(
        trees.select("record_id", "role", known_stage, predicted_stage)
    )

    metrics_df = predictions.filter(in_split("test")).agg(
        F.count("*").alias("test_records"),
        F.avg((F.col("predicted_stage") == known_stage).cast("int")).alias("accuracy"),
        F.avg((F.get(stages, 0) == known_stage).cast("int")).alias("baseline_accuracy"),
    )
    metrics = metrics_df.first().asDict()
    logger.info("growth stage model on the test records: %s", metrics)
    return FitResult(predictions, metrics)


def growth_stage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the growth stage model and impute the stages missing from the register."""
    return predict_stages(load_register(spark, data_dir)).predictions
