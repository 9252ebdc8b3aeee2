"""Compute exact quantiles from a distributed histogram.

Spark's `percentile` keeps all distinct values of a group in one task's memory. This module
instead counts each distinct value, then computes cumulative counts in parallel slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.operators.combine import null_safe_join
from treeline.operators.ordered import slice_evenly, with_running_totals


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per key and distinct value of `value_col`, including any `extra_aggs`.

    Within each key, `copies` is the value's frequency, `below` is the number of rows with a
    smaller value and `measured` is the total row count.
    """
    histogram = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("copies"), *extra_aggs
    )
    sliced = slice_evenly(histogram, keys, [value_col])
    group_sizes = sliced.groupBy(*keys).agg(F.sum("copies").alias("measured"))
    ranked = with_running_totals(sliced, keys, [value_col], sums={"below": "copies"})
    return null_safe_join(ranked, group_sizes, keys)


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate a ranked histogram to the value at the zero-based `position`."""
    return F.max(F.when(F.col("below") <= position, F.col(value_col)))


def nearest_rank_quantile(value_col: str, fraction: float) -> Column:
    """Aggregate a ranked histogram to the smallest value whose cumulative share reaches `fraction`."""
    return value_at(value_col, F.ceil(F.col("measured") * fraction) - 1)


def interpolated_quantile(value_col: str, fraction: float) -> Column:
    """Aggregate a ranked histogram to a quantile, interpolating linearly between adjacent values."""
    position = (F.col("measured") - 1) * fraction
    lower = value_at(value_col, F.floor(position))
    upper = value_at(value_col, F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
