"""Derive tree version history and girth growth from the landing table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.functions.times import seconds_between
from treeline.functions.values import SMALL_GROUP_THRESHOLD, has_plausible_girth
from treeline.operators.latest import first_by, last_by
from treeline.schemas import FLAT_COLUMNS, GIRTH, LANDING_ORDER
from treeline.sources.datasets import load_landed
from treeline.sources.scratch import create_scratch_dir
from treeline.sources.tables import save_table

_SECONDS_PER_DAY = 86_400
_DAYS_PER_YEAR = 365.25


def build_version_history(landed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each tree, with version numbers and validity intervals.

    Each landing batch is first deduplicated to the last row per tree, so the window processes
    at most one row per tree and batch, regardless of the number of duplicates.
    """
    states = (
        landed.filter(F.col("idbase").isNotNull())
        .groupBy("idbase", "landed_at")
        .agg(last_by(FLAT_COLUMNS, ["row_id"]).alias("state"))
    )
    tree_window = Window.partitionBy("idbase").orderBy("landed_at")
    return (
        states.withColumn(
            "unchanged", F.lag("state").over(tree_window).eqNullSafe(F.col("state"))
        )
        .filter(~F.col("unchanged"))
        .select(
            "state.*",
            F.row_number().over(tree_window).alias("version"),
            F.col("landed_at").alias("valid_from"),
            F.lead("landed_at").over(tree_window).alias("valid_to"),
        )
    )


def compute_girth_growth(landed: DataFrame, min_days: int = 365) -> DataFrame:
    """Compute mean annual growth per species from each tree's first and last plausible girth.

    Only trees whose two measurements landed at least `min_days` apart are included.
    """
    valid_measurements = landed.filter(
        F.col("idbase").isNotNull() & has_plausible_girth()
    )
    measurement_spans = valid_measurements.groupBy("idbase").agg(
        first_by([GIRTH], LANDING_ORDER).alias("first"),
        last_by([GIRTH, "espece"], LANDING_ORDER).alias("last"),
        seconds_between(F.min("landed_at"), F.max("landed_at")).alias("seconds"),
    )
    years = F.col("seconds").cast("double") / (_DAYS_PER_YEAR * _SECONDS_PER_DAY)
    growth_rate = (F.col("last")[GIRTH] - F.col("first")[GIRTH]) / years
    return (
        measurement_spans.filter(F.col("seconds") >= min_days * _SECONDS_PER_DAY)
        .groupBy("last.espece")
        .agg(
            F.count("*").alias("trees"),
            F.avg(growth_rate).alias("avg_growth_cm_per_year"),
            F.count_if(growth_rate < 0).alias("shrunk_trees"),
        )
        .filter(F.col("trees") > SMALL_GROUP_THRESHOLD)
    )


def tree_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tree's version history from the landing table and save it."""
    versions = build_version_history(load_landed(spark, data_dir))
    return save_table(
        versions, f"{create_scratch_dir(spark, 'inventory')}/tree_versions"
    )


def species_girth_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the girth growth rate per species from measurements landed at least a year apart."""
    return compute_girth_growth(load_landed(spark, data_dir))
