"""Read the landing folder for analysis and compact its files."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from treeline.operators.records import with_analysis_names
from treeline.schemas import ANALYSIS_NAMES
from treeline.sources.datasets import table_path
from treeline.sources.landing import LandingArchive, LandingSource
from treeline.sources.scratch import materialize, create_scratch_dir, scratch_scope
from treeline.sources.tables import BatchTable, VersionedTable

logger = logging.getLogger(__name__)


def get_rejected_files_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of files rejected because of an invalid header."""
    return BatchTable(spark, path, "file_path string, header string")


def report_rejected_files(
    rejected_files: DataFrame, path: str, batch_id: str | None = None
) -> int:
    """Record any rejected files in the table at `path` and return their count."""
    table = get_rejected_files_table(rejected_files.sparkSession, path)
    count = table.append(rejected_files, batch_id or uuid4().hex, keep_empty=False)
    if count:
        logger.warning(
            "%d files were refused for their header and are listed in %s", count, path
        )
    return count


def read_landing(landing: LandingSource, rejected_files_path: str) -> DataFrame:
    """Read all data files using the analysis column names and record any rejected files."""
    scan = landing.scan()
    report_rejected_files(scan.refused, rejected_files_path)
    return with_analysis_names(scan.records)


@scratch_scope()
def compact(landing: LandingSource, path: str) -> DataFrame:
    """Compact the landing files into a deduplicated table.

    The source is not modified. The table at `path` is replaced only after the sum of `copies`
    has been reconciled with the input record count.
    """
    observation = Observation()
    records = with_analysis_names(landing.scan().records)
    deduplicated = materialize(
        records.observe(observation, F.count(F.lit(1)).alias("records"))
        .groupBy(*ANALYSIS_NAMES)
        .agg(
            F.count("*").alias("copies"),
            F.min("modified_at").alias("first_landed_at"),
            F.max("modified_at").alias("last_landed_at"),
        )
    )
    total_copies = deduplicated.agg(F.zeroifnull(F.sum("copies"))).first()[0]
    # Spark drops the observation on empty input, and task retries after executor loss inflate
    # its count. Fall back to an explicit count in both cases.
    counts_match = total_copies > 0 and total_copies == observation.get["records"]
    if not counts_match and total_copies != (expected_count := records.count()):
        raise RuntimeError(
            f"compaction kept {total_copies} of {expected_count} records"
        )
    table = VersionedTable(landing.spark, path, deduplicated.schema)
    table.replace(deduplicated, uuid4().hex)
    logger.info("compacted %d records into %s", total_copies, path)
    return table.read()


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived landing records with their file paths and analysis column names."""
    landing = LandingArchive(spark, table_path(data_dir, "landing_files"))
    return read_landing(landing, create_scratch_dir(spark, "refused")).drop(
        "modified_at"
    )


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archived landing files into a new table and read it back."""
    landing = LandingArchive(spark, table_path(data_dir, "landing_files"))
    return compact(landing, create_scratch_dir(spark, "compact"))
