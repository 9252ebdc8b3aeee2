"""Incrementally cache parsed landing records for publishing, so each file is parsed only once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.plans.read import report_rejected_files
from treeline.reports.incremental import IncrementalSummary
from treeline.reports.standard import REPORTED_COLUMNS
from treeline.reports.summary import PUBLISHING_KEYS
from treeline.sources.landing import LandingFolder
from treeline.sources.tables import BatchTable


class ParsedLandingCache:
    """A Parquet cache of an append-only landing folder.

    Stores the report columns and `extra_columns` under `base_dir`.
    """

    def __init__(
        self, landing: LandingFolder, base_dir: str, extra_columns: Sequence[str] = ()
    ):
        spark, self._landing = landing.spark, landing
        # A correction changes previously parsed records, so it invalidates the cache.
        self._home = (
            f"{base_dir}/after_{len(landing.corrections.batches())}_corrections"
        )
        columns = ["file_path", "modified_at", *REPORTED_COLUMNS, *extra_columns]
        schema = landing.scan([]).records.select(*columns).schema
        self._rows = BatchTable(spark, f"{self._home}/rows", schema)
        self._files = BatchTable(spark, f"{self._home}/files", "file_path string")

    def catch_up(self, rejected_files_path: str, run_id: str) -> None:
        """Parse new files into the cache and record any rejected files under `run_id`."""
        batch_ids, new_files = self._rows.batches(), None
        if batch_ids:
            for batch_id in set(batch_ids).difference(self._files.batches()):
                self._files.append(
                    self._rows.read([batch_id]).select("file_path").distinct(), batch_id
                )
            parsed_files = {row.file_path for row in self._files.read().collect()}
            new_files = [
                name for name in self._landing.data_files() if name not in parsed_files
            ]
        records, rejected_files = self._landing.scan(new_files)
        if not rejected_files.isEmpty():
            report_rejected_files(rejected_files, rejected_files_path, run_id)
        self._rows.append(records, f"{len(batch_ids):010d}", keep_empty=False)

    def trees(self) -> DataFrame:
        """Return all records parsed so far."""
        return self._rows.read()

    def summary(self) -> DataFrame:
        """Merge new rows into the stored summary, grouped by `PUBLISHING_KEYS`, and return it."""
        stored_summary = IncrementalSummary(
            self._landing.spark, f"{self._home}/summary", PUBLISHING_KEYS
        )
        batch_ids = self._rows.batches()
        new_batch_ids = []
        while batch_ids and not stored_summary.has(batch_ids[-1]):
            new_batch_ids.append(batch_ids.pop())
        if new_batch_ids:
            stored_summary.merge(
                self._rows.read(new_batch_ids).withColumn(
                    "landed_at", F.col("modified_at")
                ),
                new_batch_ids[0],
            )
        return stored_summary.summary()
