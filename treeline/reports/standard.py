"""The five standard reports. Rows are not deduplicated, and null keys form their own group.

The aggregate reports take a summary (see `treeline.reports.summary`). Their `group_cols`
argument lists additional summary columns to group by, such as the snapshot timestamp.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.times import timestamp_ntz_literal
from treeline.functions.values import SMALL_GROUP_THRESHOLD
from treeline.operators.ranking import RANK, most_frequent_first, top_k_per_group
from treeline.reports.summary import mean_height, roll_up, summarise
from treeline.schemas import HEIGHT
from treeline.sources.datasets import load_landed
from treeline.sources.results import TIMESTAMP_COLUMN

TOP_SPECIES = 50

# Columns of the flat schema that the reports read.
REPORTED_COLUMNS = ("lat", "lon", "arrondissement", "espece", HEIGHT, "remarquable")

# A fixed default keeps results deterministic; scheduled runs pass their own timestamp.
DEFAULT_TIMESTAMP = datetime(2025, 2, 1)


def district_totals(summary: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the tree count per district."""
    return remarkable_totals(summary, group_cols).drop("remarkable_trees")


def remarkable_totals(summary: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return total and remarkable tree counts per district."""
    districts_df = roll_up(summary, ["arrondissement", *group_cols])
    return districts_df.select(
        "arrondissement", "total_trees", "remarkable_trees", *group_cols
    )


def species_totals(summary: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the tree count per species name, regardless of genus."""
    species_df = roll_up(summary, ["espece", *group_cols])
    return species_df.select("espece", F.col("total_trees").alias("count"), *group_cols)


def leading_species(
    summary: DataFrame, group_cols: Sequence[str] = (), k: int = TOP_SPECIES
) -> DataFrame:
    """Return the top `k` species by count, breaking ties by ascending name."""
    totals_df = species_totals(summary, group_cols)
    sort_order = most_frequent_first("count", "espece")
    return (
        top_k_per_group(totals_df, group_cols, sort_order, k).drop(RANK)
        if group_cols
        else totals_df.orderBy(*sort_order).limit(k)
    )


def height_statistics(
    summary: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Return mean, max and min height for species with more than `threshold` non-null heights."""
    species_df = roll_up(summary, ["espece", *group_cols]).filter(
        F.col("measured_trees") > threshold
    )
    count = F.col("measured_trees").alias("count")
    return species_df.select(
        "espece", mean_height(), "max_height", "min_height", count, *group_cols
    )


def select_geo_points(trees_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select the geo report columns and `extra_cols` from rows where both coordinates are non-null.

    Coordinate values are not validated.
    """
    points_df = trees_df.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return points_df.select(*REPORTED_COLUMNS, *extra_cols).withColumnRenamed(
        HEIGHT, "hauteur"
    )


def stamped(report_df: DataFrame, stamp: datetime) -> DataFrame:
    """Append the run timestamp as the last column of `report_df`."""
    return report_df.withColumn(TIMESTAMP_COLUMN, timestamp_ntz_literal(stamp))


def district_counts(
    spark: SparkSession, data_dir: str, stamp: datetime = DEFAULT_TIMESTAMP
) -> DataFrame:
    """Count landed rows per district."""
    summary = summarise(load_landed(spark, data_dir), ["arrondissement"])
    return stamped(district_totals(summary), stamp)


def top_species(
    spark: SparkSession, data_dir: str, stamp: datetime = DEFAULT_TIMESTAMP
) -> DataFrame:
    """Return the top 50 species by landed row count, in descending order."""
    return stamped(
        leading_species(summarise(load_landed(spark, data_dir), ["espece"])), stamp
    )


def species_height_stats(
    spark: SparkSession, data_dir: str, stamp: datetime = DEFAULT_TIMESTAMP
) -> DataFrame:
    """Return height statistics for species with more than five measurements, highest mean first."""
    report_df = height_statistics(summarise(load_landed(spark, data_dir), ["espece"]))
    return stamped(report_df, stamp).orderBy(
        F.desc("avg_height"), F.asc_nulls_last("espece")
    )


def remarkable_by_district(
    spark: SparkSession, data_dir: str, stamp: datetime = DEFAULT_TIMESTAMP
) -> DataFrame:
    """Count all landed rows and those flagged as remarkable, per district."""
    summary = summarise(load_landed(spark, data_dir), ["arrondissement"])
    return stamped(remarkable_totals(summary), stamp)


def geo_points(
    spark: SparkSession, data_dir: str, stamp: datetime = DEFAULT_TIMESTAMP
) -> DataFrame:
    """Return the map's geo points: all landed rows where both coordinates are non-null."""
    return stamped(select_geo_points(load_landed(spark, data_dir)), stamp)
