"""A summary table that is updated incrementally from newly landed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.times import timestamp_ntz_literal
from treeline.reports.summary import SUMMARY_KEYS, mean_height, roll_up, summarise
from treeline.schemas import LANDED_SCHEMA
from treeline.sources.datasets import load_landed
from treeline.sources.results import stamp_name
from treeline.sources.scratch import materialize, create_scratch_dir, scratch_scope
from treeline.sources.tables import VersionedTable, create_empty_df


class IncrementalSummary:
    """A persisted summary with one row per district and species by default.

    Merge cost scales with the size of the increment rather than the full history.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = SUMMARY_KEYS
    ):
        self._keys = keys
        schema = _summarise_landed(create_empty_df(spark, LANDED_SCHEMA), keys).schema
        self._table = VersionedTable(spark, path, schema)

    def has(self, increment_id: str) -> bool:
        """Return whether the given increment has already been merged."""
        return self._table.has(increment_id)

    def merge(self, landed_df: DataFrame, increment_id: str) -> None:
        """Merge newly landed rows. This is a no-op if `increment_id` was already merged."""
        self._add(_summarise_landed(landed_df, self._keys), increment_id)

    @scratch_scope()
    def merge_by_quarter(self, landed_df: DataFrame) -> None:
        """Merge rows past the `landed_at` high watermark, one calendar quarter at a time.

        `landed_df` is scanned once. An incomplete quarter is resumed by the next call.
        """
        max_landed_at = F.max("last_landed_at")
        if (watermark := self.summary().agg(max_landed_at).first()[0]) is not None:
            landed_df = landed_df.filter(
                F.col("landed_at") > timestamp_ntz_literal(watermark)
            )
        quarter = F.year("landed_at") * 10 + F.quarter("landed_at")
        quarterly_df = _summarise_landed(
            landed_df.withColumn("quarter", quarter), ["quarter", *self._keys]
        )
        summary_df = materialize(quarterly_df)
        for quarter_id, end_ts in sorted(
            summary_df.groupBy("quarter").agg(max_landed_at).collect()
        ):
            increment_df = summary_df.filter(F.col("quarter") == quarter_id).drop(
                "quarter"
            )
            self._add(increment_df, f"until_{stamp_name(end_ts)}")

    def summary(self) -> DataFrame:
        """Return the additive summary used by the reports in `treeline.reports.standard`."""
        return self._table.read()

    def read(self) -> DataFrame:
        """Return the summary with mean heights instead of height sums."""
        count_cols = ("total_trees", "remarkable_trees", "measured_trees")
        return self.summary().select(
            *self._keys,
            *count_cols,
            mean_height(),
            "max_height",
            "min_height",
            "last_landed_at",
        )

    def _add(self, increment_df: DataFrame, increment_id: str) -> None:
        self._table.replace(
            roll_up(self.summary().unionByName(increment_df), self._keys), increment_id
        )


def incremental_report_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table from the landing table, one quarter at a time."""
    summary_table = IncrementalSummary(spark, create_scratch_dir(spark, "summary"))
    summary_table.merge_by_quarter(load_landed(spark, data_dir))
    return summary_table.read()


def _summarise_landed(landed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summarise(landed_df, keys, F.max("landed_at").alias("last_landed_at"))
