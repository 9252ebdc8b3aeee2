"""Sweeps: repeated full extracts of a paginated service that pick up updated records."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.times import EPOCH, timestamp_ntz_literal, seconds_between
from treeline.operators.pages import pages_to_messages
from treeline.sources.message_log import JournaledLog, MessageLog
from treeline.sources.paged_service import PagedService, PageError, page_offsets
from treeline.sources.recorded_service import RecordedService
from treeline.sources.results import stamp_name
from treeline.sources.scratch import materialize, scratch_scope
from treeline.sources.tables import BatchTable

logger = logging.getLogger(__name__)

Service = PagedService | RecordedService

PAGES_PER_STEP = 1_000_000
REPAIR_ATTEMPTS = 2

_REQUEST_SCHEMA = (
    "sweep_at timestamp_ntz, fetch_id bigint, fetched_at timestamp_ntz, page_offset bigint, "
    "attempt int, is_repair boolean, http_status int, outcome string, items array<string>"
)
_LAST_STEP = "end"


def sweep_id(sweep_at: Column) -> Column:
    """Return the sweep time in epoch microseconds, used as `fetch_id` for all its messages."""
    return (seconds_between(timestamp_ntz_literal(EPOCH), sweep_at) * 1_000_000).cast(
        "long"
    )


class SweepRunner:
    """Run sweeps into a message log, recording every request under `base_dir`.

    Each step persists its responses before sending them. A rerun therefore sends the same
    records or none, and the failure report always stays consistent with the log.
    """

    def __init__(self, spark: SparkSession, base_dir: str, log: MessageLog):
        self._spark = spark
        self._log = JournaledLog(spark, log, f"{base_dir}/sent")
        self._requests = BatchTable(spark, f"{base_dir}/requests", _REQUEST_SCHEMA)

    def fetch(
        self,
        service: Service,
        sweep_at: datetime,
        start: int = 0,
        end: int | None = None,
        skip_failed: bool = False,
        pages_per_step: int = PAGES_PER_STEP,
    ) -> int:
        """Start or resume the sweep identified by `sweep_at`; return the number of messages sent.

        Raise `PageError` if a page returns no records, unless `skip_failed` is set.
        """
        prefix = f"{stamp_name(sweep_at)}_until_"
        fetched_batches = [
            batch for batch in self._requests.batches() if batch.startswith(prefix)
        ]
        sent_count = sum(map(self._send, fetched_batches))
        if prefix + _LAST_STEP in fetched_batches:
            return sent_count
        start = max(
            (int(batch.removeprefix(prefix)) for batch in fetched_batches),
            default=start,
        )
        requested_end = end
        end = service.find_end(start, end, skip_failed)
        step = pages_per_step * service.limit
        for step_start in range(start, max(end, start + 1), step):
            batch = prefix + (
                str(step_start + step) if step_start + step < end else _LAST_STEP
            )
            offsets = page_offsets(
                self._spark, step_start, min(step_start + step, end), service.limit
            )
            requests = _with_sweep_metadata(
                _truncate_items(requested_end, service.ask(offsets)),
                sweep_at,
                is_repair=False,
            )
            with scratch_scope():
                self._requests.append(
                    requests if skip_failed else _require_complete(requests), batch
                )
            sent_count += self._send(batch)
        return sent_count

    def repair(
        self,
        service: Service,
        sweep_at: datetime,
        repair_id: str,
        attempts: int = REPAIR_ATTEMPTS,
    ) -> int:
        """Retry a sweep's undelivered pages and return the number of messages sent.

        Idempotent per `repair_id`; use a new ID to retry pages that are still missing.
        """
        batch = f"{stamp_name(sweep_at)}_repair_{repair_id}"
        if not self._requests.has(batch):
            missing_pages = self.passed_over().filter(
                F.col("sweep_at") == timestamp_ntz_literal(sweep_at)
            )
            requests = service.ask(missing_pages.drop("sweep_at"), attempts)
            self._requests.append(
                _with_sweep_metadata(requests, sweep_at, is_repair=True), batch
            )
        return self._send(batch)

    def passed_over(self) -> DataFrame:
        """Return each undelivered page's `sweep_at`, `page_offset` and attempt count (`tried`)."""
        return _find_undelivered_pages(self._requests.read())

    def failed_requests(self) -> DataFrame:
        """Return attempts with no records, plus `page_state`: `retried`, `recovered` or `lost`."""
        requests = self._requests.read()
        join_keys = ["sweep_at", "page_offset"]
        state = (
            F.when(F.col("is_repair"), "recovered")
            .otherwise("retried")
            .alias("page_state")
        )
        delivered = requests.filter("outcome = 'ok'").select(*join_keys, state)
        failed = requests.filter("outcome <> 'ok'").drop("items")
        return failed.join(delivered, join_keys, "left").fillna({"page_state": "lost"})

    def _send(self, batch: str) -> int:
        pages = self._requests.read([batch]).withColumn(
            "fetch_id", sweep_id(F.col("sweep_at"))
        )
        sent_count = self._log.append(pages_to_messages(pages), batch)
        logger.info("sent %d messages for %s", sent_count, batch)
        return sent_count


def _with_sweep_metadata(
    requests: DataFrame, sweep_at: datetime, is_repair: bool
) -> DataFrame:
    return requests.withColumns(
        {"sweep_at": timestamp_ntz_literal(sweep_at), "is_repair": F.lit(is_repair)}
    )


def _require_complete(requests: DataFrame) -> DataFrame:
    requests = materialize(requests)
    if failed_page := _find_undelivered_pages(requests).orderBy("page_offset").first():
        raise PageError(f"the page at offset {failed_page.page_offset} gave no records")
    return requests


def _truncate_items(end_offset: int | None, requests: DataFrame) -> DataFrame:
    if end_offset is None:
        return requests
    return requests.withColumn(
        "items",
        F.filter("items", lambda _, index: F.col("page_offset") + index < end_offset),
    )


def _find_undelivered_pages(requests: DataFrame) -> DataFrame:
    pages = requests.groupBy("sweep_at", "page_offset").agg(
        F.max("attempt").alias("tried"),
        F.bool_or(F.col("outcome") == "ok").alias("is_delivered"),
    )
    return pages.filter("NOT is_delivered").drop("is_delivered")
