"""Landing table checks: replay audits, column profiling and row validation before publishing."""

import logging
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from treeline.functions.geo import has_valid_coordinates
from treeline.functions.values import (
    MAX_GIRTH_CM,
    MAX_HEIGHT_M,
    SMALL_GROUP_THRESHOLD,
    is_non_empty,
    is_finite,
)
from treeline.operators.combine import union_all
from treeline.operators.ordered import slice_evenly, with_running_totals
from treeline.quality.messages import ValidationCounts
from treeline.schemas import FLAT_COLUMNS, GIRTH, HEIGHT, LANDED_SCHEMA
from treeline.session import run_concurrently
from treeline.sources.datasets import load_landed
from treeline.sources.results import GEO_DATA
from treeline.sources.scratch import create_scratch_dir
from treeline.sources.tables import BatchTable

logger = logging.getLogger(__name__)


def audit_batches(landed: DataFrame) -> DataFrame:
    """Count new, changed, duplicate and null-ID rows in each landed batch.

    `inflation` is the cumulative row count divided by the cumulative distinct tree count.
    No row-to-row comparison is needed: new rows are trees first seen in the batch, changed
    rows are the other record versions first seen in it, and the rest are duplicates.
    """
    first_seen = F.min("landed_at").alias("landed_at")
    versions = (
        landed.filter(F.col("idbase").isNotNull())
        .groupBy(*FLAT_COLUMNS)
        .agg(first_seen)
    )
    trees = versions.groupBy("idbase").agg(first_seen)
    null_id_flag = F.col("idbase").isNull().cast("int")
    indicators = union_all(
        [
            landed.select(
                "landed_at",
                F.lit(1).alias("total_rows"),
                null_id_flag.alias("no_id_rows"),
            ),
            versions.select("landed_at", F.lit(1).alias("first_rows")),
            trees.select("landed_at", F.lit(1).alias("new_rows")),
        ]
    )
    batch_counts = indicators.groupBy("landed_at").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in indicators.columns[1:])
    )
    running_sums = {"rows_before": "total_rows", "trees_before": "new_rows"}
    sliced_batches = slice_evenly(batch_counts, [], ["landed_at"])
    total_rows = F.col("total_rows")
    new_versions = F.col("first_rows")
    new_trees = F.col("new_rows")
    return with_running_totals(
        sliced_batches, [], ["landed_at"], sums=running_sums
    ).select(
        "landed_at",
        total_rows,
        "no_id_rows",
        new_trees,
        (total_rows - F.col("no_id_rows") - new_versions).alias("repeated_rows"),
        (new_versions - new_trees).alias("changed_rows"),
        F.try_divide(
            F.col("rows_before") + total_rows, F.col("trees_before") + new_trees
        ).alias("inflation"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string and double columns: null, unusable and exact distinct counts, and extremes.

    All columns share one scan and one shuffle of their distinct values.
    """
    entries = (
        _build_profile_entry(field.name, field.dataType == DoubleType())
        for field in df.schema
    )
    value_counts = (
        df.select(F.inline(F.array(*entries)))
        .groupBy("column_name", "text", "number")
        .count()
    )
    # Ensure every column gets an output row even when the input is empty.
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    is_unusable = (F.trim("text") == "") | ~is_finite("number")
    finite_value = F.when(is_finite("number"), F.col("number"))
    return (
        union_all([value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_values"),
            F.sum(F.when(is_unusable, F.col("count")).otherwise(0)).alias(
                "unusable_values"
            ),
            F.count_if(~is_null).alias("distinct_values"),
            F.max(F.length("text")).alias("max_length"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )


def build_validation_rules(
    max_height: float = MAX_HEIGHT_M, max_girth: float = MAX_GIRTH_CM
) -> dict[str, Column]:
    """Map rule names to violation predicates. Null measurements and fully null points pass."""
    lon, lat = F.col("lon"), F.col("lat")
    return {
        "no_id": ~is_non_empty("idbase"),
        "bad_height": F.isnan(HEIGHT) | ~F.col(HEIGHT).between(0, max_height),
        "bad_girth": F.isnan(GIRTH) | ~F.col(GIRTH).between(0, max_girth),
        "half_point": lon.isNull() != lat.isNull(),
        "bad_point": lon.isNotNull() & lat.isNotNull() & ~has_valid_coordinates(),
        "too_long": ~GEO_DATA.fits(),
    }


class RowValidator:
    """Validate landed rows and route them to a clean table or a quarantine table."""

    def __init__(self, spark: SparkSession, path: str):
        quarantine_schema = StructType(list(LANDED_SCHEMA)).add(
            "rules", ArrayType(StringType())
        )
        self.clean = BatchTable(spark, f"{path}/clean", LANDED_SCHEMA)
        self.quarantine = BatchTable(spark, f"{path}/quarantine", quarantine_schema)

    def check(
        self,
        landed: DataFrame,
        batch: str | None = None,
        max_height: float = MAX_HEIGHT_M,
        max_girth: float = MAX_GIRTH_CM,
    ) -> ValidationCounts:
        """Append valid rows to the clean table; quarantine the rest with their violated `rules`."""
        batch = batch or uuid4().hex
        rules = build_validation_rules(max_height, max_girth)
        is_invalid = reduce(or_, rules.values()).eqNullSafe(True)
        violations = F.array_compact(
            F.array(*(F.when(rule, name) for name, rule in rules.items()))
        )
        invalid_rows = landed.filter(is_invalid).withColumn("rules", violations)
        counts = run_concurrently(
            landed.sparkSession,
            lambda: self.clean.append(landed.filter(~is_invalid), batch),
            lambda: self.quarantine.append(invalid_rows, batch),
        )
        logger.info("%d rows are clean and %d are quarantined", *counts)
        return ValidationCounts(*counts)


def compare_swapped_heights(trees: DataFrame) -> DataFrame:
    """Compare legacy height statistics (girth read as height) with the correct ones by species."""
    species_stats = trees.groupBy("espece").agg(
        F.avg(GIRTH).alias("legacy_avg"),
        F.max(GIRTH).alias("legacy_max"),
        F.min(GIRTH).alias("legacy_min"),
        F.count(GIRTH).alias("legacy_count"),
        F.avg(HEIGHT).alias("true_avg"),
        F.count(HEIGHT).alias("true_count"),
    )
    return species_stats.filter(F.col("legacy_count") > SMALL_GROUP_THRESHOLD)


def landing_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new rows per landed batch and the row count inflation caused by replays."""
    return audit_batches(load_landed(spark, data_dir))


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values, lengths and ranges for every landed column."""
    return profile_columns(load_landed(spark, data_dir).select(*FLAT_COLUMNS))


def landing_validation(
    spark: SparkSession,
    data_dir: str,
    max_height: float = MAX_HEIGHT_M,
    max_girth: float = MAX_GIRTH_CM,
) -> DataFrame:
    """Quarantine invalid landed rows and return one row per rule violation."""
    validator = RowValidator(spark, create_scratch_dir(spark, "validation"))
    validator.check(
        load_landed(spark, data_dir), max_height=max_height, max_girth=max_girth
    )
    return validator.quarantine.read().select(
        "row_id", F.explode("rules").alias("rule"), "idbase"
    )


def height_swap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce height statistics that were published with girth in place of height."""
    return compare_swapped_heights(load_landed(spark, data_dir))


def _build_profile_entry(name: str, is_numeric: bool) -> Column:
    text, number = (
        (F.lit(None), F.col(name)) if is_numeric else (F.col(name), F.lit(None))
    )
    return F.struct(
        F.lit(name).alias("column_name"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )
