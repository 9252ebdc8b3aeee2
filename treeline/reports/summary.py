"""The additive summary from which all four aggregate reports are derived.

Summaries of any two sets of rows can be merged, and a summary can be rolled up to a subset of
its grouping keys. A single scan therefore serves every report, snapshot and increment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.functions.values import is_remarkable
from treeline.schemas import HEIGHT
from treeline.sources.results import GEO_DATA

SUMMARY_KEYS = ("arrondissement", "espece")

# This extra grouping key preserves all fields of the few geo points that exceed their table's
# column limits, so finding them needs no separate scan. It is null for all other rows.
OVERSIZED_POINT = "oversized_point"
PUBLISHING_KEYS = (*SUMMARY_KEYS, OVERSIZED_POINT)

_MERGE_AGGS = {
    "total_trees": F.sum,
    "remarkable_trees": F.sum,
    "measured_trees": F.sum,
    "height_sum": F.sum,
    "max_height": F.max,
    "min_height": F.min,
    "last_landed_at": F.max,
}


def tree_count_aggs() -> list[Column]:
    """Return aggregate expressions for total and remarkable tree counts."""
    return [
        F.count("*").alias("total_trees"),
        F.count_if(is_remarkable()).alias("remarkable_trees"),
    ]


def height_aggs() -> list[Column]:
    """Return aggregate expressions over non-null heights, including outliers. NaN sorts highest."""
    return [
        F.count(HEIGHT).alias("measured_trees"),
        F.sum(HEIGHT).alias("height_sum"),
        F.max(HEIGHT).alias("max_height"),
        F.min(HEIGHT).alias("min_height"),
    ]


def mean_height() -> Column:
    """Compute `avg_height` for a summary row, or null if it has no height measurements."""
    return F.try_divide("height_sum", "measured_trees").alias("avg_height")


def summarise(
    trees_df: DataFrame, keys: Sequence[str] = SUMMARY_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Aggregate counts, height statistics and `extra_aggs` by `keys`.

    Spark prunes any aggregates that downstream reports do not use.
    """
    if OVERSIZED_POINT in keys:
        point = F.struct("lat", "lon", F.col(HEIGHT).alias("hauteur"), "remarquable")
        is_oversized = F.expr("lat IS NOT NULL AND lon IS NOT NULL") & ~GEO_DATA.fits()
        trees_df = trees_df.withColumn(OVERSIZED_POINT, F.when(is_oversized, point))
    return trees_df.groupBy(*keys).agg(*tree_count_aggs(), *height_aggs(), *extra_aggs)


def count_oversized_points(summary_df: DataFrame) -> DataFrame:
    """Return one row per occurrence of a geo point that exceeds its table's column limits.

    `summary_df` must be grouped by `PUBLISHING_KEYS`.
    """
    oversized_df = summary_df.filter(F.col(OVERSIZED_POINT).isNotNull())
    copy_index = F.explode(F.sequence(F.lit(1), "total_trees"))
    return oversized_df.select("*", f"{OVERSIZED_POINT}.*", copy_index.alias("copy"))


def roll_up(summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate summary rows by `keys`."""
    metric_cols = (name for name in _MERGE_AGGS if name in summary_df.columns)
    return summary_df.groupBy(*keys).agg(
        *(_MERGE_AGGS[name](name).alias(name) for name in metric_cols)
    )
