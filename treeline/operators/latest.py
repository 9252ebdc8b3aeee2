"""Select the first or last row of each group.

These helpers use aggregates rather than window functions, so each task partially aggregates
its rows before the shuffle and a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by(columns: Sequence[str], order: Sequence[str]) -> Column:
    """Return a struct of `columns` from the group's first row, sorted by `order`."""
    return F.min_by(F.struct(*columns), F.struct(*order))


def last_by(columns: Sequence[str], order: Sequence[str]) -> Column:
    """Return a struct of `columns` from the group's last row, sorted by `order`."""
    return F.max_by(F.struct(*columns), F.struct(*order))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order`, keeping all columns."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(last_by(value_cols, order).alias("latest"))
    return latest.select(*keys, "latest.*").select(*df.columns)


def get_latest_per_tree(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the latest row for each `idbase`. Null IDs identify no tree and are dropped."""
    return get_latest_rows(df.filter(F.col("idbase").isNotNull()), ["idbase"], order)
