"""Audit request outcomes and offset coverage for the paginated service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.operators.intervals import compute_coverage, intervals_to_pages
from treeline.operators.pages import parse_pages
from treeline.sources.datasets import load
from treeline.sources.paged_service import PagedService


def classify_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Return each request's outcome and the next offset to fetch.

    `legacy_next_offset` reproduces a cursor that advances by one after a page with records and
    resets to 0 otherwise, which explains overlapping pages and restarts in old logs.
    """
    offset = F.col("page_offset")
    return parse_pages(pages).select(
        "fetch_id",
        offset,
        "outcome",
        "records",
        (offset + F.col("records")).alias("next_offset"),
        F.when(F.col("records") > 0, offset + 1)
        .otherwise(0)
        .alias("legacy_next_offset"),
    )


def compute_delivered_ranges(pages: DataFrame) -> DataFrame:
    """Group source positions into contiguous ranges by delivery count; 0 indicates a gap."""
    page_ranges = parse_pages(pages).select(
        F.col("page_offset").alias("first_position"),
        (F.col("page_offset") + F.col("records") - 1).alias("last_position"),
    )
    return compute_coverage(page_ranges)


def find_missing_pages(pages: DataFrame, limit: int = PagedService.limit) -> DataFrame:
    """Return page requests of at most `limit` records that fill every gap without overlap."""
    return intervals_to_pages(
        compute_delivered_ranges(pages).filter(F.col("deliveries") == 0), limit
    )


def page_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish failed requests from empty pages and report the next offset for each request."""
    return classify_fetch_outcomes(load(spark, data_dir, "api_pages"))


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery counts per source range, showing gaps and duplicate deliveries."""
    return compute_delivered_ranges(load(spark, data_dir, "api_pages"))


def page_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset and limit of each request needed to backfill undelivered records."""
    return find_missing_pages(load(spark, data_dir, "api_pages"))
