"""Height statistics after sigma clipping, which iteratively removes outliers until convergence.

Clipping only narrows a species' height range and needs just the count, mean and variance of the
values in that range. Spark therefore pre-aggregates heights into narrow bins with those moments,
and a task clips each species' bins as long as the clipping bounds fall between bins. If a bound
falls inside a bin, the species is re-binned from the heights within its new range. Distinct
heights recorded to the metre or decimetre never share a bin, so they converge in a single pass.
"""

from collections import deque
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from treeline.functions.values import SMALL_GROUP_THRESHOLD, is_measured
from treeline.operators.combine import null_safe_join, union_all
from treeline.schemas import HEIGHT
from treeline.sources.datasets import load_register
from treeline.sources.scratch import materialize

# Bins are 0.1% wide, so a species has at most 2,303 bins per order of magnitude.
BINS_PER_LOG_UNIT = 1000

_CLIPPED_STATS_SCHEMA = pa.schema(
    {
        "espece": pa.string(),
        "avg_height": pa.float64(),
        "max_height": pa.float64(),
        "min_height": pa.float64(),
        "kept": pa.int64(),
        "measured": pa.int64(),
        "rounds": pa.int32(),
        "settled": pa.bool_(),
    }
)


def compute_clipped_statistics(records_df: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute height statistics per species after clipping at `sigmas` standard deviations.

    `rounds` counts the iterations that removed at least one value.
    """
    heights_df = records_df.where(is_measured(HEIGHT)).select("espece", HEIGHT)
    pending_df = heights_df.withColumns(
        {"measured": F.lit(None).cast("long"), "rounds": F.lit(0)}
    )
    converged_dfs = []
    while True:
        bins_by_species = _bin_heights(pending_df).groupBy("espece")
        clipped_df = materialize(
            bins_by_species.applyInArrow(
                lambda bins: _sigma_clip(bins, sigmas),
                from_arrow_schema(_CLIPPED_STATS_SCHEMA),
            )
        ).where(F.col("measured") > SMALL_GROUP_THRESHOLD)
        converged_dfs.append(clipped_df.where("settled"))
        unconverged_df = clipped_df.where(~F.col("settled"))
        if unconverged_df.isEmpty():
            break
        in_range = F.col(HEIGHT).between(F.col("min_height"), F.col("max_height"))
        pending_df = null_safe_join(heights_df, unconverged_df, ["espece"]).where(
            in_range
        )
    removed_count = (F.col("measured") - F.col("kept")).alias("removed")
    return union_all(converged_dfs).select(
        "espece",
        "avg_height",
        "max_height",
        "min_height",
        "kept",
        removed_count,
        "rounds",
    )


def clipped_height_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return height statistics per species, with outliers removed by sigma clipping."""
    return compute_clipped_statistics(load_register(spark, data_dir))


def _bin_heights(heights: DataFrame) -> DataFrame:
    bin_index = F.floor(F.log(HEIGHT) * BINS_PER_LOG_UNIT).alias("number")
    return heights.groupBy("espece", "measured", "rounds", bin_index).agg(
        F.count("*").alias("size"),
        F.min(HEIGHT).alias("least"),
        F.max(HEIGHT).alias("greatest"),
        F.avg(HEIGHT).alias("mean"),
        F.var_pop(HEIGHT).alias("variance"),
    )


def _compute_moments(heights: dict) -> tuple[int, Fraction, Fraction]:
    """Return a bin's count, sum and sum of squares (exact if it has one distinct value)."""
    is_constant = heights["least"] == heights["greatest"]
    mean = Fraction(heights["least" if is_constant else "mean"])
    variance = Fraction(0 if is_constant else heights["variance"])
    return (
        heights["size"],
        heights["size"] * mean,
        heights["size"] * (variance + mean**2),
    )


def _sigma_clip(table: pa.Table, sigmas: float) -> pa.Table:
    """Sigma-clip one species' bins, using exact fractions to retain heights at the threshold."""
    bins = deque(table.sort_by("least").to_pylist())
    count, total, sum_sq = map(sum, zip(*map(_compute_moments, bins)))
    result = {**bins[0], "measured": bins[0]["measured"] or count}
    while True:
        mean = total / count
        threshold_sq = (
            Fraction(sigmas) ** 2 * (sum_sq - total * mean) / max(count - 1, 1)
        )
        low, high = bins[0]["least"], bins[-1]["greatest"]
        result["settled"] = not (
            _is_outlier(low, mean, threshold_sq)
            or _is_outlier(high, mean, threshold_sq)
        )
        if result["settled"]:
            break
        result["rounds"] += 1
        dropped_bins = []
        while bins[0]["greatest"] < mean and _is_outlier(
            bins[0]["greatest"], mean, threshold_sq
        ):
            dropped_bins.append(bins.popleft())
        while bins[-1]["least"] > mean and _is_outlier(
            bins[-1]["least"], mean, threshold_sq
        ):
            dropped_bins.append(bins.pop())
        if _is_outlier(bins[0]["least"], mean, threshold_sq) or _is_outlier(
            bins[-1]["greatest"], mean, threshold_sq
        ):
            low = _find_clip_boundary(mean, low, threshold_sq)
            high = _find_clip_boundary(mean, high, threshold_sq)
            break
        for bin_count, bin_total, bin_sum_sq in map(_compute_moments, dropped_bins):
            count = count - bin_count
            total = total - bin_total
            sum_sq = sum_sq - bin_sum_sq
    result.update(avg_height=float(mean), min_height=low, max_height=high, kept=count)
    return pa.Table.from_pylist([result], _CLIPPED_STATS_SCHEMA)


def _is_outlier(height: float, mean: Fraction, threshold_sq: Fraction) -> bool:
    return (Fraction(height) - mean) ** 2 > threshold_sq


def _find_clip_boundary(mean: Fraction, end: float, threshold_sq: Fraction) -> float:
    """Bisect between `mean` and `end` to find the outermost float that is not an outlier."""
    if not _is_outlier(end, mean, threshold_sq):
        return end
    inlier, outlier = float(mean), end
    while (midpoint := (inlier + outlier) / 2) not in (inlier, outlier):
        inlier, outlier = (
            (inlier, midpoint)
            if _is_outlier(midpoint, mean, threshold_sq)
            else (midpoint, outlier)
        )
    return inlier
