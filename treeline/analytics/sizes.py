"""Exact size percentiles, height outliers and allometric curves per species."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.values import (
    SMALL_GROUP_THRESHOLD,
    has_plausible_girth,
    has_plausible_height,
    is_measured,
)
from treeline.operators.combine import null_safe_join
from treeline.operators.quantiles import (
    interpolated_quantile,
    nearest_rank_quantile,
    build_ranked_histogram,
)
from treeline.schemas import GIRTH, HEIGHT
from treeline.sources.datasets import load_register
from treeline.sources.scratch import materialize


def compute_size_percentiles(records: DataFrame) -> DataFrame:
    """Return exact height and girth percentiles and the largest record per genus and species."""
    keys = ["genre", "espece", "measure"]
    sizes = (
        records.withColumnsRenamed({HEIGHT: "height", GIRTH: "girth"})
        .unpivot(
            ["record_id", "genre", "espece"], ["height", "girth"], "measure", "size"
        )
        .filter(is_measured("size"))
    )
    histogram = build_ranked_histogram(
        sizes, keys, "size", F.min("record_id").alias("record_id")
    )
    return (
        histogram.filter(F.col("measured") > SMALL_GROUP_THRESHOLD)
        .groupBy(*keys, "measured")
        .agg(
            *(
                interpolated_quantile("size", p / 100).alias(f"p{p}")
                for p in (10, 50, 90)
            ),
            F.max("size").alias("max_value"),
            F.max_by("record_id", "size").alias("largest_record_id"),
        )
    )


def find_height_outliers(records: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return records more than `iqr_multiplier` IQRs outside their species' height quartiles."""
    measured = records.filter(F.col("espece").isNotNull() & is_measured(HEIGHT))
    # Materializing gives Spark the quartiles' size, which usually avoids shuffling the records.
    quartiles = materialize(
        build_ranked_histogram(measured, ["espece"], HEIGHT)
        .filter(F.col("measured") > SMALL_GROUP_THRESHOLD)
        .groupBy("espece")
        .agg(
            nearest_rank_quantile(HEIGHT, 0.25).alias("q1"),
            nearest_rank_quantile(HEIGHT, 0.75).alias("q3"),
        )
    )
    height = F.col(HEIGHT)
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(height < q1 - margin, "low").when(height > q3 + margin, "high")
    return (
        null_safe_join(measured, quartiles, ["espece"])
        .select("record_id", "idbase", "espece", height, q1, q3, side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def fit_allometric_curves(records: DataFrame) -> DataFrame:
    """Fit a least squares regression of ln(height) on ln(girth) per species where both vary."""
    is_valid = (
        F.col("espece").isNotNull() & has_plausible_height() & has_plausible_girth()
    )
    y, x = F.log(HEIGHT), F.log(GIRTH)
    both_vary = (F.min(HEIGHT) < F.max(HEIGHT)) & (F.min(GIRTH) < F.max(GIRTH))
    regression_stats = (
        records.filter(is_valid)
        .groupBy("espece")
        .agg(
            F.count("*").alias("trees"),
            both_vary.alias("both_vary"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_slope(y, x).alias("slope"),
            F.try_divide(F.var_pop(x), F.var_pop(y)).alias("variance_ratio"),
        )
    )
    r_squared = (F.pow("slope", 2) * F.col("variance_ratio")).alias("r_squared")
    fitted = regression_stats.filter(
        (F.col("trees") > SMALL_GROUP_THRESHOLD) & F.col("both_vary")
    )
    return fitted.select("espece", "trees", "intercept", "slope", r_squared)


def taxon_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact height and girth percentiles, separating same-named species by genus."""
    return compute_size_percentiles(load_register(spark, data_dir))


def height_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose height is an outlier for their species and should be remeasured."""
    return find_height_outliers(load_register(spark, data_dir))


def height_girth_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a curve per species that predicts a tree's height from its girth."""
    return fit_allometric_curves(load_register(spark, data_dir))
