"""Approximate aggregations over the landing table using mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.functions.values import SMALL_GROUP_THRESHOLD, is_measured
from treeline.schemas import HEIGHT
from treeline.sources.datasets import load_landed
from treeline.sources.scratch import create_scratch_dir
from treeline.sources.tables import save_table

PROFILED_COLUMNS = ("idbase", "idemplacement", "adresse", "espece")

# 2**14 HyperLogLog registers: a standard error of 0.8%, in at most 16 KB.
_HLL_BITS = 14

# Frequency sketches are merged in groups of this many tasks first, so that the final merge
# does not receive one sketch from every scan task.
_MERGE_FAN_IN = 512


def build_monthly_tree_sketches(landed: DataFrame) -> DataFrame:
    """Count rows with an id and build a HyperLogLog `sketch` of the ids per district and month."""
    month = F.trunc(F.col("landed_at").cast("date"), "month").alias("month_start")
    # The sketch ignores nulls, but the hash of a null id is not null, so filter those ids out.
    sketch = F.hll_sketch_agg(F.xxhash64("idbase"), _HLL_BITS).alias("sketch")
    trees = landed.filter(F.col("idbase").isNotNull())
    return trees.groupBy("arrondissement", month).agg(
        F.count("*").alias("landed_rows"), sketch
    )


def estimate_distinct_trees(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct trees per district from the sketches alone."""
    cumulative_window = Window.partitionBy("arrondissement").orderBy("month_start")
    return sketches.select(
        "arrondissement",
        "month_start",
        "landed_rows",
        _estimate_cardinality(F.col("sketch")).alias("month_trees"),
        _estimate_cardinality(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "trees_so_far"
        ),
    )


def estimate_height_quantiles(trees: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 of height per species, within `rank_error` in relative rank."""
    quantiles = F.percentile_approx(HEIGHT, [0.5, 0.9, 0.99], math.ceil(1 / rank_error))
    by_species = trees.filter(is_measured(HEIGHT)).groupBy("espece")
    estimates = by_species.agg(
        F.count("*").alias("measured"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )
    return estimates.filter(F.col("measured") > SMALL_GROUP_THRESHOLD)


def estimate_frequent_values(
    df: DataFrame,
    columns: Sequence[str] = PROFILED_COLUMNS,
    min_support: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find and count the values of string `columns` with a frequency of at least `min_support`.

    Counts are off by less than half of `error` times the row count. No frequent value is missed,
    and none below `min_support - error` is returned. Only sketches are shuffled, not values.
    """
    max_items_tracked = F.lit(math.ceil(8 / error))
    top_k = F.lit(math.ceil(1 / (min_support - error)))
    value = F.col("column_value")
    sketch = F.col("sketch")
    partial_sketches = (
        df.unpivot([], list(columns), "column_name", "column_value")
        .withColumn("tasks", F.floor(F.spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("column_name", "tasks")
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", value, max_items_tracked).alias(
                "sketch"
            ),
        )
    )
    merged = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        F.call_function("approx_top_k_combine", sketch, max_items_tracked).alias(
            "sketch"
        ),
    )
    is_frequent = F.col("count") >= (min_support - error / 2) * F.col("rows")
    return (
        merged.select(
            "*", F.inline(F.call_function("approx_top_k_estimate", sketch, top_k))
        )
        .filter(is_frequent & F.col("item").isNotNull())
        .selectExpr("column_name", "item AS column_value", "count AS estimated_rows")
    )


def approx_distinct_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per district and month, and estimate the distinct trees from them."""
    sketches = build_monthly_tree_sketches(load_landed(spark, data_dir))
    stored = save_table(
        sketches, f"{create_scratch_dir(spark, 'sketches')}/monthly_trees"
    )
    return estimate_distinct_trees(stored)


def approx_height_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate height quantiles per species, which are more robust to outliers than the mean."""
    return estimate_height_quantiles(load_landed(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent trees, sites, addresses and species in the landing table."""
    return estimate_frequent_values(load_landed(spark, data_dir))


def _estimate_cardinality(sketch: Column) -> Column:
    # Union the sketch with itself, as an unmerged sketch's estimate depends on insertion order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
