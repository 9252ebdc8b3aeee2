"""Running aggregates and lag for groups that are too large for one task.

A standard window sends each group to a single task. These operators split the ordered rows
into slices, run the window within each slice, and use one summary row per slice to carry the
result across slice boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from treeline.operators.latest import get_latest_rows
from treeline.sources.scratch import materialize

SLICE = "slice"


def slice_evenly(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Assign rows to ordered slices of roughly equal size, regardless of value distribution.

    The boundaries come from Spark's range partitioning and are non-deterministic, so the
    result is materialized before it is reused.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn(SLICE, F.spark_partition_id()))


def slice_by_width(df: DataFrame, position_col: str, bits: int = 16) -> DataFrame:
    """Assign rows to slices of width 2**`bits` on a fairly dense integer column, such as offsets."""
    return df.withColumn(SLICE, F.shiftright(position_col, bits))


def with_running_totals(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over each key's preceding rows, excluding the current row.

    `sums` and `maxima` map each output column to its input column. On a key's first row, a
    sum is 0 and a maximum is null.
    """
    sums, maxima = sums or {}, maxima or {}
    aggs = [(name, F.sum, value) for name, value in sums.items()]
    aggs += [(name, F.max, value) for name, value in maxima.items()]

    # The window and the join are both keyed on this column, so they share a shuffle.
    keyed = sliced.withColumn("piece", F.struct(*keys, SLICE)).drop(SLICE)
    slice_window = _preceding_rows_window(["piece"], order)
    local_totals = keyed.withColumns(
        {name: agg_fn(value).over(slice_window) for name, agg_fn, value in aggs}
    )

    slice_totals = keyed.groupBy("piece").agg(
        *(agg_fn(value).alias(n) for n, agg_fn, value in aggs)
    )
    carry_window = _preceding_rows_window(
        [f"piece.{key}" for key in keys], [f"piece.{SLICE}"]
    )
    carry_cols = {
        f"carried_{name}": agg_fn(name).over(carry_window) for name, agg_fn, _ in aggs
    }
    joined = local_totals.join(
        slice_totals.withColumns(carry_cols).select("piece", *carry_cols), "piece"
    )

    totals = {
        name: F.zeroifnull(name) + F.zeroifnull(f"carried_{name}") for name in sums
    }
    totals.update({name: F.greatest(name, f"carried_{name}") for name in maxima})
    return joined.withColumns(totals).drop("piece", *carry_cols)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the key's previous row, or null on its first row.

    The last row of each slice is copied into the next slice. Only these boundary rows are
    shuffled to a single task.
    """
    sliced = slice_evenly(df, keys, order)
    last_rows = get_latest_rows(sliced, [SLICE], [*keys, *order])
    boundary_rows = last_rows.withColumn(
        SLICE, F.lead(SLICE).over(Window.orderBy(SLICE))
    )
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(F.desc("borrowed"), *order)
    return (
        sliced.withColumn("borrowed", F.lit(False))
        .unionByName(boundary_rows.withColumn("borrowed", F.lit(True)))
        .withColumn("previous", F.lag(F.struct(*columns)).over(slice_window))
        .filter(~F.col("borrowed"))
        .drop("borrowed", SLICE)
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
