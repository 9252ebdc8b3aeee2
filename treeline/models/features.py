"""Shared model utilities: the train/test split and size, species and site features."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.functions.values import has_plausible_girth, has_plausible_height
from treeline.operators.combine import null_safe_join
from treeline.schemas import GIRTH, HEIGHT
from treeline.sources.scratch import materialize

# Hold out every fifth labelled record for model evaluation.
TEST_SPLIT_MODULUS = 5

# Dimensions of a typical city tree. Features are centred on these, so 0 is a reasonable default.
TYPICAL_GIRTH_CM = 85.0
TYPICAL_HEIGHT_M = 10.0

SIZE_FEATURES = (
    "girth",
    "relative_girth",
    "usual_girth",
    "relative_height",
    "height_alone",
    "no_girth",
    "no_size",
    "land_label",
)


class FitResult(NamedTuple):
    """A model's per-record predictions and its test set metrics."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def with_split(records: DataFrame, label_col: str, unlabelled_split: str) -> DataFrame:
    """Add `role`: `unlabelled_split` where `label_col` is null, otherwise `test` or `train`."""
    split = (
        F.when(F.col(label_col).isNull(), unlabelled_split)
        .when(F.col("record_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return records.withColumn("role", split)


def in_split(split: str) -> Column:
    """Return a predicate that matches the records in the given split."""
    return F.col("role") == split


def log_girth() -> Column:
    """Return the log ratio of girth to typical girth, or null if the girth is implausible."""
    return F.when(
        has_plausible_girth(), F.log(F.col(GIRTH)) - F.log(F.lit(TYPICAL_GIRTH_CM))
    )


def log_height() -> Column:
    """Return the log ratio of height to typical height, or null if the height is implausible."""
    return F.when(
        has_plausible_height(), F.log(F.col(HEIGHT)) - F.log(F.lit(TYPICAL_HEIGHT_M))
    )


def with_smoothed_group_means(
    records: DataFrame, key: str, values: Mapping[str, Column], prior_weight: float
) -> DataFrame:
    """Add the smoothed training set mean of each of the named `values`, grouped by `key`.

    Smoothing adds `prior_weight` pseudo-observations of 0, which shrinks the means of small
    groups towards 0. Unseen groups get 0. This encodes a categorical column as a single
    feature, regardless of its cardinality.
    """
    groups = records.filter(in_split("train")).groupBy(key)
    means = groups.agg(
        *(
            (F.sum(value) / (F.count(value) + prior_weight)).alias(n)
            for n, value in values.items()
        )
    )
    return null_safe_join(records, materialize(means), [key], "left").fillna(
        0.0, list(values)
    )


def with_size_features(records: DataFrame) -> DataFrame:
    """Add the `SIZE_FEATURES`, which describe tree size overall and relative to the species.

    Height is more informative when girth is missing, so that case has its own height feature.
    `land_label` is the smoothed mean of the `label` column for the tree's land category.
    """
    girth, height = log_girth(), log_height()
    records = with_smoothed_group_means(
        records, "espece", {"usual_girth": girth, "usual_height": height}, 8
    )
    records = with_smoothed_group_means(
        records, "domanialite", {"land_label": F.col("label")}, 1
    )
    relative_height = height - F.col("usual_height")
    features = {
        "girth": girth,
        "relative_girth": girth - F.col("usual_girth"),
        "relative_height": relative_height,
        "height_alone": F.when(girth.isNull(), relative_height),
        "no_girth": girth.isNull(),
        "no_size": girth.isNull() & height.isNull(),
    }
    return records.withColumns(
        {n: F.zeroifnull(f.cast("double")) for n, f in features.items()}
    )


def assemble_features(records: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble `feature_cols` into the `features` vector that Spark ML estimators expect."""
    return records.withColumn("features", array_to_vector(F.array(*feature_cols)))


def linear_predictor(
    feature_cols: Sequence[str], weights: Iterable[float], intercept: float
) -> Column:
    """Build a column expression for a fitted linear model, so scoring can use Spark's codegen."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, weights, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))
