"""End-to-end pipeline that runs the ingest, land and publish stages in one application."""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import ClassVar, NamedTuple, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treeline.functions.times import timestamp_ntz_literal
from treeline.operators.combine import union_all
from treeline.operators.pages import source_position
from treeline.plans.fetch import ingest_service
from treeline.plans.ingest import TOPIC, Cursor, ingest
from treeline.plans.parsed import ParsedLandingCache
from treeline.plans.publish import publish, publish_current, set_aside, stored_rows
from treeline.plans.sweep import REPAIR_ATTEMPTS, Service, SweepRunner, sweep_id
from treeline.reports.snapshots import SingleSnapshot
from treeline.reports.standard import DEFAULT_TIMESTAMP
from treeline.schemas import FLAT_SCHEMA, MESSAGE_ORIGIN, MESSAGE_SCHEMA
from treeline.sources.datasets import load
from treeline.sources.landing import LandingFolder
from treeline.sources.message_log import ParquetLog, JournaledLog, MessageLog
from treeline.sources.paged_service import PagedService
from treeline.sources.recorded_service import RecordedService
from treeline.sources.results import (
    BY_DISTRICT,
    RESULT_TABLES,
    TIMESTAMP_COLUMN,
    ParquetResultStore,
    ResultStore,
    stamp_name,
)
from treeline.sources.scratch import create_scratch_dir
from treeline.streaming.landing import Lander

logger = logging.getLogger(__name__)

T = TypeVar("T")

_ROW_COUNT_COLUMNS = (
    "district_rows",
    "species_rows",
    "height_rows",
    "remarkable_rows",
    "geo_rows",
)


class PipelineRunStats(NamedTuple):
    """Number of rows written by each stage of a pipeline run."""

    messages_sent: int
    rows_landed: int
    rows_published: dict[str, int]


@dataclass
class Pipeline:
    """An incremental pipeline that appends to a message log, landing folder and result tables.

    Each run is identified by its timestamp, and every stage detects work already completed for
    it. Rerunning a complete or partial run is therefore idempotent and adds only missing data.

    Attributes:
        state_path: Directory for checkpoints, failed requests and auxiliary tables.
        retry_delay: Seconds to wait before retrying a failed stage, which is retried once.
        start, end: Offset range to fetch from a service. Defaults to all records.
        skip_failed: Whether to skip pages that a service fails to return.
    """

    LANDING_SCHEMA: ClassVar[StructType] = FLAT_SCHEMA

    spark: SparkSession
    log: MessageLog
    landing: LandingFolder
    store: ResultStore
    state_path: str
    retry_delay: float = 0.0
    start: int = 0
    end: int | None = None
    skip_failed: bool = False

    @classmethod
    def in_folder(
        cls, spark: SparkSession, base_dir: str, topic: str = TOPIC, **settings
    ) -> Self:
        """Create a pipeline that stores all data and state as files under `base_dir`."""
        return cls(
            spark,
            ParquetLog(spark, f"{base_dir}/log", topic),
            LandingFolder(spark, f"{base_dir}/landing", cls.LANDING_SCHEMA),
            ParquetResultStore(spark, f"{base_dir}/results"),
            f"{base_dir}/state",
            **settings,
        )

    def run(
        self, source: DataFrame | PagedService, stamp: datetime
    ) -> PipelineRunStats:
        """Ingest `source`, land the new messages, and publish everything landed so far.

        `source` is either this run's recorded pages or a service to read from the saved cursor.
        """
        sent_count = self._attempt("ingest", lambda: self._ingest(source, stamp))
        landed_count = self._attempt("land", self._land)
        return PipelineRunStats(
            sent_count,
            landed_count,
            self._attempt("publish", lambda: self._publish(stamp)),
        )

    def run_daily(self, pages: DataFrame) -> dict[date, PipelineRunStats]:
        """Run once per calendar day of recorded pages, timestamped at the following midnight."""
        fetch_date = F.col("fetched_at").cast("date")
        runs = {}
        for (day,) in sorted(pages.select(fetch_date).distinct().collect()):
            next_midnight = datetime(day.year, day.month, day.day) + timedelta(days=1)
            runs[day] = self.run(
                pages.filter(fetch_date == day.isoformat()), next_midnight
            )
        return runs

    def daily_accounts(self, pages: DataFrame) -> DataFrame:
        """Return message and row counts for each day in `pages`. Call after `run_daily`.

        A run's landed row count is the sum of its district totals, including quarantined rows.
        """
        report_rows = union_all(
            [
                stored_rows(self.store).withColumn("stored_in", F.col("table_name")),
                set_aside(self.spark, self.state_path).read(),
            ]
        )
        entries = union_all(
            [
                pages.select(F.to_date("fetched_at").alias("run_day")),
                self.log.read().select(
                    F.to_date("msg_ts").alias("run_day"), "msg_offset"
                ),
                report_rows.withColumn("run_day", F.to_date(TIMESTAMP_COLUMN) - 1),
            ]
        )
        landed_count = F.when(
            F.col("table_name") == BY_DISTRICT.name, F.col("tree_count")
        ).otherwise(0)
        return entries.groupBy("run_day").agg(
            F.count("msg_offset").alias("messages_sent"),
            F.sum(landed_count).alias("landed_rows"),
            *(
                F.count_if(F.col("stored_in") == table.name).alias(name)
                for name, table in zip(_ROW_COUNT_COLUMNS, RESULT_TABLES, strict=True)
            ),
        )

    def _ingest(self, source: DataFrame | PagedService, stamp: datetime) -> int:
        failures_path = f"{self.state_path}/failed_requests"
        if isinstance(source, PagedService):
            cursor = Cursor(self.spark, f"{self.state_path}/cursor", self.start)
            options = {"skip_failed": self.skip_failed, "failures_path": failures_path}
            return ingest_service(
                self.spark, source, self.log, cursor, self.end, **options
            )
        log = JournaledLog(self.spark, self.log, f"{self.state_path}/sent")
        return ingest(source, log, failures_path, stamp_name(stamp)).messages_sent

    def _publish(self, stamp: datetime) -> dict[str, int]:
        cache = self._parse_new_files(stamp)
        snapshot = SingleSnapshot(cache.trees(), stamp, cache.summary())
        return publish(snapshot, self.store, self.state_path)

    def _parse_new_files(
        self, stamp: datetime, *extra_columns: str
    ) -> ParsedLandingCache:
        cache = ParsedLandingCache(
            self.landing, f"{self.state_path}/parsed", extra_columns
        )
        cache.catch_up(f"{self.state_path}/refused_files", stamp_name(stamp))
        return cache

    def _land(self) -> int:
        lander = Lander(self.spark, f"{self.state_path}/lander", self.landing)
        lander.run(self.log.stream())
        return lander.rows_landed

    def _attempt(self, stage: str, run_stage: Callable[[], T]) -> T:
        try:
            return run_stage()
        except Exception:
            logger.exception("the %s stage failed and will be tried once more", stage)
        time.sleep(self.retry_delay)
        return run_stage()


class SweepPipeline(Pipeline):
    """A pipeline that rereads the service from `start` on every run to capture updated trees.

    Landed rows include their sweep ID and position, and reports use each tree's latest record.
    """

    LANDING_SCHEMA = StructType(
        [*(MESSAGE_SCHEMA[name] for name in MESSAGE_ORIGIN), *FLAT_SCHEMA]
    )

    @property
    def sweeps(self) -> SweepRunner:
        """The runner that tracks requests across all runs, including failures and skipped pages."""
        return SweepRunner(self.spark, f"{self.state_path}/sweeps", self.log)

    def repair(
        self,
        service: Service,
        sweep_at: datetime,
        repair_id: str,
        max_attempts: int = REPAIR_ATTEMPTS,
    ) -> PipelineRunStats:
        """Fetch and land the pages that a sweep skipped. The next run publishes them."""
        sent_count = self._attempt(
            "ingest",
            lambda: self.sweeps.repair(service, sweep_at, repair_id, max_attempts),
        )
        return PipelineRunStats(sent_count, self._attempt("land", self._land), {})

    def _ingest(self, source: Service, stamp: datetime) -> int:
        return self.sweeps.fetch(source, stamp, self.start, self.end, self.skip_failed)

    def _publish(self, stamp: datetime) -> dict[str, int]:
        landed_trees = self._parse_new_files(stamp, "idbase", *MESSAGE_ORIGIN).trees()
        trees_with_position = landed_trees.withColumn("position", source_position())
        order_by = ["fetch_id", "position", "page_offset"]
        return publish_current(
            trees_with_position, self.store, self.state_path, stamp, order_by
        )


def ingest_land_publish(
    spark: SparkSession, data_dir: str, stamp: datetime = DEFAULT_TIMESTAMP
) -> DataFrame:
    """Run the pipeline once over all recorded pages and return the rows of the five result tables."""
    pipeline = Pipeline.in_folder(spark, create_scratch_dir(spark, "flow"))
    pipeline.run(load(spark, data_dir, "api_pages"), stamp)
    return stored_rows(pipeline.store)


def ingest_land_publish_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for each day of recorded pages and return each run's row counts."""
    pipeline = Pipeline.in_folder(spark, create_scratch_dir(spark, "flow"))
    pages = load(spark, data_dir, "api_pages")
    pipeline.run_daily(pages)
    return pipeline.daily_accounts(pages)


def sweep_land_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline per recorded sweep and return the results with cumulative landed counts."""
    pipeline = SweepPipeline.in_folder(
        spark, create_scratch_dir(spark, "flow"), skip_failed=True
    )
    for sweep_at, service in _iter_recorded_sweeps(spark, data_dir):
        pipeline.run(service, sweep_at)
    results = stored_rows(pipeline.store).withColumn(
        "fetch_id", sweep_id(F.col(TIMESTAMP_COLUMN))
    )
    landed_counts = pipeline.landing.scan().records.groupBy("fetch_id").count()
    per_sweep = union_all(
        [landed_counts, results.select("fetch_id").distinct()]
    ).groupBy("fetch_id")
    running_total = (
        F.sum(F.sum("count")).over(Window.orderBy("fetch_id")).alias("landed_rows")
    )
    return results.join(per_sweep.agg(running_total), "fetch_id").drop("fetch_id")


def failed_page_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each recorded sweep once and return every failed request with its page's final state."""
    pipeline = SweepPipeline.in_folder(spark, create_scratch_dir(spark, "flow"))
    for sweep_at, service in _iter_recorded_sweeps(spark, data_dir):
        pipeline.sweeps.fetch(service, sweep_at, skip_failed=True)
        pipeline.repair(service, sweep_at, "first")
    column_mapping = {"fetch_id": "reply_id", "outcome": "reason"}
    failures = (
        pipeline.sweeps.failed_requests()
        .withColumnsRenamed(column_mapping)
        .filter("reply_id IS NOT NULL")
    )
    landed_counts = (
        pipeline.landing.scan().records.groupBy("fetch_id", "page_offset").count()
    )
    request_columns = [
        "sweep_at",
        "page_offset",
        "attempt",
        "reply_id",
        "http_status",
        "reason",
    ]
    return (
        failures.withColumn("fetch_id", sweep_id(F.col("sweep_at")))
        .join(landed_counts, ["fetch_id", "page_offset"], "left")
        .select(
            *request_columns,
            "page_state",
            F.zeroifnull("count").alias("landed_records"),
        )
    )


def _iter_recorded_sweeps(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[datetime, Service]]:
    responses = load(spark, data_dir, "service_replies")
    for (sweep_at,) in sorted(responses.select("sweep_at").distinct().collect()):
        yield sweep_at, RecordedService(
            responses.filter(F.col("sweep_at") == timestamp_ntz_literal(sweep_at))
        )
