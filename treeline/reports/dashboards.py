"""Queries for the six dashboard panels. Each reads all snapshots of one result table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.reports.snapshots import load_published_snapshots
from treeline.sources.results import (
    BY_DISTRICT,
    BY_SPECIES,
    GEO_DATA,
    HEIGHT_STATS,
    REMARKABLE_STATS,
    TIMESTAMP_COLUMN,
    ParquetResultStore,
    ResultStore,
    ResultTable,
)
from treeline.sources.scratch import create_scratch_dir


@dataclass(frozen=True)
class Panel:
    """A dashboard panel's source table, columns and sort order.

    Rows are sorted by ascending timestamp, or descending by the `largest_first` column if set.
    """

    table: ResultTable
    columns: tuple[str, ...]
    largest_first: str | None = None

    def read(self, store: ResultStore) -> DataFrame:
        """Read the panel's rows from `store` in display order."""
        sort_order = (
            F.desc(self.largest_first)
            if self.largest_first
            else F.asc(TIMESTAMP_COLUMN)
        )
        # All rows in a snapshot share a timestamp, which would skew the sort onto one task. Using
        # the input partition ID as a tiebreaker lets Spark split a snapshot across range partitions.
        df = store.read(self.table).withColumn("input", F.spark_partition_id())
        return df.orderBy(sort_order, "input").select(TIMESTAMP_COLUMN, *self.columns)


PANELS = {
    "districts": Panel(BY_DISTRICT, ("total_trees", "arrondissement")),
    "species": Panel(BY_SPECIES, ("count", "espece"), largest_first="count"),
    "avg_height": Panel(HEIGHT_STATS, ("avg_height", "espece")),
    "height_range": Panel(HEIGHT_STATS, ("max_height", "min_height", "espece")),
    "remarkable": Panel(
        REMARKABLE_STATS, ("total_trees", "remarkable_trees", "arrondissement")
    ),
    "locations": Panel(GEO_DATA, ("lat", "lon", "espece")),
}


def rebuild_and_serve(spark: SparkSession, data_dir: str, panel: Panel) -> DataFrame:
    """Backfill the panel's table for all successful runs, without length limits, and query it."""
    snapshots = load_published_snapshots(spark, data_dir)
    store = ParquetResultStore(
        spark, create_scratch_dir(spark, "history"), bounded=False
    )
    store.create(panel.table)
    store.append(panel.table, snapshots.report(panel.table), snapshots.stamps)
    return panel.read(store)


def dashboard_district_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district totals for all published snapshots, oldest first."""
    return rebuild_and_serve(spark, data_dir, PANELS["districts"])


def dashboard_species_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 species of every published snapshot, sorted by descending count."""
    return rebuild_and_serve(spark, data_dir, PANELS["species"])


def dashboard_avg_height_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean height per species for all published snapshots, oldest first."""
    return rebuild_and_serve(spark, data_dir, PANELS["avg_height"])


def dashboard_height_range_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max and min height per species for all published snapshots, oldest first."""
    return rebuild_and_serve(spark, data_dir, PANELS["height_range"])


def dashboard_remarkable_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and remarkable tree counts per district and published snapshot, oldest first."""
    return rebuild_and_serve(spark, data_dir, PANELS["remarkable"])


def dashboard_location_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap's tree coordinates for all published snapshots, oldest first."""
    return rebuild_and_serve(spark, data_dir, PANELS["locations"])
