"""Timestamped reports for a single snapshot or point-in-time snapshots of an append-only table."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.operators.moments import with_next_timestamp_index
from treeline.reports.standard import (
    district_totals,
    height_statistics,
    leading_species,
    select_geo_points,
    remarkable_totals,
    stamped,
)
from treeline.reports.summary import PUBLISHING_KEYS, SUMMARY_KEYS, roll_up, summarise
from treeline.sources.datasets import load, load_landed
from treeline.sources.results import (
    BY_DISTRICT,
    BY_SPECIES,
    GEO_DATA,
    HEIGHT_STATS,
    REMARKABLE_STATS,
    TIMESTAMP_COLUMN,
    ResultTable,
)
from treeline.sources.scratch import materialize
from treeline.sources.tables import create_df_from_columns

SNAPSHOT = "snapshot"

_AGGREGATE_REPORTS = {
    BY_DISTRICT.name: district_totals,
    BY_SPECIES.name: leading_species,
    HEIGHT_STATS.name: height_statistics,
    REMARKABLE_STATS.name: remarkable_totals,
}


class Snapshots(ABC):
    """Base class for report input data at one or more snapshot timestamps."""

    stamps: Sequence[datetime]

    @abstractmethod
    def summary(self, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
        """Return each snapshot's summary, grouped by `keys` and `timestamp`."""

    @abstractmethod
    def points(self) -> DataFrame:
        """Return each snapshot's geo points with its `timestamp`."""

    def stored_summary(self) -> DataFrame:
        """Return the summary grouped by `PUBLISHING_KEYS`, materialized for repeated reads."""
        return materialize(self.summary(PUBLISHING_KEYS))

    def report(
        self, table: ResultTable, summary_df: DataFrame | None = None
    ) -> DataFrame:
        """Build the timestamped report for `table`.

        Pass a materialized `summary_df` to reuse it across tables.
        """
        if table == GEO_DATA:
            return self.points()
        if summary_df is None:
            summary_df = self.summary(
                [key for key in SUMMARY_KEYS if key in table.columns]
            )
        return _AGGREGATE_REPORTS[table.name](summary_df, [TIMESTAMP_COLUMN])


class SingleSnapshot(Snapshots):
    """A snapshot of all rows in `trees` at a single timestamp."""

    def __init__(
        self, trees: DataFrame, stamp: datetime, kept: DataFrame | None = None
    ):
        """`kept` is an optional materialized summary of `trees`, grouped by `PUBLISHING_KEYS`."""
        self.stamps = [stamp]
        self._trees = trees
        self._kept = kept

    def stored_summary(self) -> DataFrame:
        return (
            super().stored_summary()
            if self._kept is None
            else stamped(self._kept, *self.stamps)
        )

    def summary(self, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
        return stamped(summarise(self._trees, keys), self.stamps[0])

    def points(self) -> DataFrame:
        return stamped(select_geo_points(self._trees), self.stamps[0])


class PastSnapshots(Snapshots):
    """Point-in-time snapshots of the landing table: rows with `landed_at` <= each timestamp.

    The table is scanned once regardless of the number of timestamps. Each row is assigned to
    the first snapshot that includes it, and only summaries are carried forward to later ones.
    """

    def __init__(self, landed: DataFrame, timestamps: Iterable[datetime]):
        self.stamps = sorted(set(timestamps))
        self._numbered = create_df_from_columns(
            landed.sparkSession,
            f"{SNAPSHOT} int, {TIMESTAMP_COLUMN} timestamp_ntz",
            snapshot=range(len(self.stamps)),
            timestamp=self.stamps,
        )
        self.arrivals = with_next_timestamp_index(
            landed, "landed_at", self.stamps, SNAPSHOT
        )
        """Landed rows, each with the zero-based index of the first `snapshot` that includes it."""

    def stamped(self, df: DataFrame) -> DataFrame:
        """Replace each row's `snapshot` index with that snapshot's `timestamp`."""
        return df.join(self._numbered, SNAPSHOT).drop(SNAPSHOT)

    def carry_forward(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `snapshot`, from its own index through the last."""
        snapshot_indices = F.sequence(F.col(SNAPSHOT), F.lit(len(self.stamps) - 1))
        return df.withColumn(SNAPSHOT, F.explode(snapshot_indices))

    def numbered_summary(self, keys: Sequence[str]) -> DataFrame:
        """Return partial aggregates by `keys` and `snapshot` index, to be merged with `roll_up`."""
        return self.carry_forward(summarise(self.arrivals, [*keys, SNAPSHOT]))

    def summary(self, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
        return roll_up(
            self.stamped(self.numbered_summary(keys)), [*keys, TIMESTAMP_COLUMN]
        )

    def points(self) -> DataFrame:
        return self.stamped(
            self.carry_forward(select_geo_points(self.arrivals, [SNAPSHOT]))
        )


def get_run_timestamps(runs_df: DataFrame) -> list[datetime]:
    """Return the sorted, distinct `run_ts` values that identify the publishing runs' snapshots."""
    return sorted({row.run_ts for row in runs_df.select("run_ts").collect()})


def load_published_snapshots(spark: SparkSession, data_dir: str) -> PastSnapshots:
    """Load the snapshots of the successful publishing runs in `data_dir`."""
    successful_runs_df = load(spark, data_dir, "publish_runs").filter(
        F.col("run_state") == "success"
    )
    return PastSnapshots(
        load_landed(spark, data_dir), get_run_timestamps(successful_runs_df)
    )
