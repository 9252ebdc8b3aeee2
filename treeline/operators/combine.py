"""Helpers for unions, repartitioning and null-safe joins that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality join condition on `keys`."""
    return [left[key].eqNullSafe(right[key]) for key in keys]


def null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` on `keys`, treating nulls as equal.

    `lookup_df` is usually aggregated by the same keys. Joining on them directly would reuse
    the aggregate's partitioning, which prevents Spark from splitting a skewed partition.
    Joining on a struct of the keys forces a separate shuffle on each side, so adaptive query
    execution can broadcast `lookup_df` if it is small, or split any skewed partitions.
    """
    join_key = F.struct(*keys)
    keyed_lookup = lookup_df.withColumn("lookup_key", join_key).drop(*keys)
    joined = df.withColumn("lookup_key", join_key).join(keyed_lookup, "lookup_key", how)
    return joined.drop("lookup_key")


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Hash-partition on all columns to distribute distinct rows evenly before a fan-out join."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *df.columns)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` before expensive per-row work, but only if most cores would be idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if 0 < 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )
