"""Coverage counts and pagination for integer intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.operators.combine import repartition_evenly
from treeline.operators.ordered import slice_by_width, with_running_totals

PAGES_PER_BLOCK = 1 << 16


def compute_coverage(intervals: DataFrame, start: int = 0) -> DataFrame:
    """Split the range from `start` to the last covered position into constant-coverage segments.

    Intervals and segments have inclusive `first_position` and `last_position` bounds;
    `deliveries` counts the intervals covering a segment. The sweep line shuffles only the
    endpoints, so the cost does not depend on interval length.
    """
    first = F.greatest("first_position", F.lit(start))
    end = F.col("last_position") + 1
    endpoints = F.array(
        F.struct(first.alias("position"), F.lit(1).alias("step")),
        F.struct(end.alias("position"), F.lit(-1).alias("step")),
    )
    deltas = (
        intervals.filter(first < end)
        .select(F.inline(endpoints))
        .groupBy("position")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )
    running_totals = with_running_totals(
        slice_by_width(deltas, "position"),
        keys=[],
        order=["position"],
        sums={"deliveries": "step"},
        maxima={"last_step": "position"},
    )
    return running_totals.filter(F.col("position") > start).select(
        F.coalesce("last_step", F.lit(start)).alias("first_position"),
        (F.col("position") - 1).alias("last_position"),
        "deliveries",
    )


def intervals_to_pages(
    intervals: DataFrame, limit: int, pages_per_block: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Return `page_offset` and `page_limit` for the fewest pages that exactly cover `intervals`.

    Long intervals are first split into blocks, so their pages are generated in parallel.
    """
    last = F.col("last_position")
    offset = F.col("page_offset")
    block_start = F.col("block")
    block_size = F.lit(limit * pages_per_block)
    blocks = intervals.select(
        F.explode(F.sequence("first_position", last, block_size)), last
    )
    offsets = F.sequence(
        block_start, F.least(block_start + block_size - 1, last), F.lit(limit)
    )
    return (
        repartition_evenly(blocks.toDF("block", "last_position"))
        .withColumn("page_offset", F.explode(offsets))
        .select(
            offset,
            F.least(last - offset + 1, F.lit(limit)).cast("int").alias("page_limit"),
        )
    )
