"""Apply the retention policy by moving expired snapshots from the result tables to an archive."""

import logging
from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.operators.combine import union_all
from treeline.plans.publish import publish, stored_rows
from treeline.reports.snapshots import load_published_snapshots
from treeline.sources.results import RESULT_TABLES, TIMESTAMP_COLUMN, ParquetResultStore
from treeline.sources.scratch import create_scratch_dir
from treeline.sources.tables import commit_in_order

logger = logging.getLogger(__name__)

RETENTION_PERIOD = timedelta(days=180)


def find_expired_timestamps(
    timestamps: Collection[datetime], retention: timedelta = RETENTION_PERIOD
) -> set[datetime]:
    """Return timestamps more than `retention` older than the latest, except each year's last."""
    latest_by_year = {ts.year: ts for ts in sorted(timestamps)}
    latest = max(timestamps, default=None)
    return {ts for ts in timestamps if latest - ts > retention} - set(
        latest_by_year.values()
    )


def archive_expired_snapshots(
    store: ParquetResultStore,
    archive: ParquetResultStore,
    retention: timedelta = RETENTION_PERIOD,
) -> dict[str, int]:
    """Move expired snapshots from all five tables to `archive`. Returns the row count per table.

    Snapshots are removed only after the archived rows are verified by row count and checksum.
    The job is safe to rerun after a failure at any point.
    """
    expired = find_expired_timestamps(
        set().union(*map(store.stamps, RESULT_TABLES)), retention
    )
    expired_by_table = {
        table: expired & store.live_stamps(table) for table in RESULT_TABLES
    }
    for table in expired_by_table:
        archive.create(table)
    staged_writes = (
        archive.stage(table, store.read(table, timestamps), timestamps)
        for table, timestamps in expired_by_table.items()
    )
    row_counts = commit_in_order(store.spark, staged_writes)

    signed_checksums = (
        result_store.read(table, timestamps).select(
            F.lit(table.name).alias("table"),
            TIMESTAMP_COLUMN,
            F.lit(sign).alias("rows"),
            (F.xxhash64(*table.columns).cast("decimal(20, 0)") * sign).alias(
                "checksum"
            ),
        )
        for table, timestamps in expired_by_table.items()
        for result_store, sign in ((store, 1), (archive, -1))
    )
    differences = (
        union_all(signed_checksums)
        .groupBy("table", TIMESTAMP_COLUMN)
        .sum("rows", "checksum")
    )
    if mismatch := differences.filter(
        "`sum(rows)` <> 0 OR `sum(checksum)` <> 0"
    ).first():
        raise RuntimeError(
            f"the archive's {mismatch.table} differs at {mismatch[TIMESTAMP_COLUMN]}"
        )

    for table, timestamps in expired_by_table.items():
        store.retire(table, timestamps)
    logger.info("moved %d rows to %s", sum(row_counts), archive.folder.uri)
    return {
        table.name: count
        for table, count in zip(expired_by_table, row_counts, strict=True)
    }


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every successful run, archive expired snapshots, and count live and archived rows."""
    base_dir = create_scratch_dir(spark, "retention")
    store, archive = (
        ParquetResultStore(spark, f"{base_dir}/{name}")
        for name in ("results", "archive")
    )
    publish(load_published_snapshots(spark, data_dir), store, f"{base_dir}/side")
    archive_expired_snapshots(store, archive)

    is_live = F.col("is_live")
    dfs = (
        stored_rows(result_store).withColumn("is_live", F.lit(result_store is store))
        for result_store in (store, archive)
    )
    return (
        union_all(dfs)
        .groupBy("table_name", TIMESTAMP_COLUMN)
        .agg(
            F.count_if(is_live).alias("live_rows"),
            F.count_if(~is_live).alias("archived_rows"),
            F.sum(F.coalesce("tree_count", F.lit(1))).alias("trees"),
        )
    )
