"""Select the top k rows of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "rank"


def most_frequent_first(count_col: str, name_col: str) -> list[Column]:
    """Return sort keys for count descending, then name ascending by code point with nulls last."""
    return [F.desc(count_col), F.asc_nulls_last(name_col)]


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = RANK,
) -> DataFrame:
    """Return the top `k` rows of each group by `order`, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle (for `k` up to
    spark.sql.optimizer.windowGroupLimitThreshold), so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
