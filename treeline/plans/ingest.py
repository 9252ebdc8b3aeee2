"""Ingest records from pages, a live service or a typed export into the message log."""

import logging
from typing import NamedTuple
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.operators.combine import ensure_parallelism
from treeline.operators.intervals import compute_coverage
from treeline.operators.latest import first_by
from treeline.operators.pages import (
    has_failed,
    parse_pages,
    pages_to_messages,
    source_position,
)
from treeline.operators.records import encode_records, parse_messages
from treeline.schemas import HEIGHT, MESSAGE_ORIGIN
from treeline.session import run_concurrently
from treeline.sources.datasets import load
from treeline.sources.message_log import ParquetLog, MessageLog
from treeline.sources.scratch import materialize, create_scratch_dir, scratch_scope
from treeline.sources.tables import BatchTable

logger = logging.getLogger(__name__)

TOPIC = "tree-records"

_FAILURE_SCHEMA = (
    "fetch_id bigint, fetched_at timestamp_ntz, page_offset bigint, page_limit int, "
    "http_status int, outcome string"
)


class IngestResult(NamedTuple):
    """Counts of messages sent and failed requests for one ingestion run."""

    messages_sent: int
    failed_requests: int


class Cursor:
    """A checkpoint that tracks ingestion progress and skipped source positions.

    Each advance atomically writes the skipped ranges, using the new position as the batch ID.
    """

    def __init__(self, spark: SparkSession, path: str, start: int = 0):
        """Initialize the cursor, using `start` as its position until the first advance."""
        self._advances = BatchTable(
            spark, path, "first_position bigint, last_position bigint"
        )
        self._start = start

    def position(self) -> int:
        """Return the first position that has not been published or skipped."""
        return max(map(int, self._advances.batches()), default=self._start)

    def batch(self) -> str:
        """Return the batch ID for messages starting at the current position."""
        return (
            f"{uuid5(NAMESPACE_URL, self._advances.folder.uri).hex}-{self.position()}"
        )

    def advance(self, messages: DataFrame) -> None:
        """Advance the cursor past `messages`, which must not be empty."""
        position = source_position()
        intervals = messages.groupBy("fetch_id").agg(
            F.min(position).alias("first_position"),
            F.max(position).alias("last_position"),
        )
        gaps = compute_coverage(intervals, self.position()).filter(
            F.col("deliveries") == 0
        )
        next_position = messages.agg(F.max(position) + 1).first()[0]
        gap_count = self._advances.append(gaps, str(next_position))
        logger.info(
            "the cursor moved to %d, passing over %d stretches",
            next_position,
            gap_count,
        )

    def passed_over(self) -> DataFrame:
        """Return the position ranges before the cursor that no page delivered."""
        return self._advances.read()


def failed_requests(spark: SparkSession, path: str) -> BatchTable:
    """Return the table where `ingest` records failed requests."""
    return BatchTable(spark, path, _FAILURE_SCHEMA)


@scratch_scope()
def ingest(
    pages: DataFrame, log: MessageLog, failures_path: str, batch_id: str | None = None
) -> IngestResult:
    """Send all records from successful requests to the log and record the failed requests.

    Overlapping and repeated pages are not deduplicated; use `ingest_from_cursor` for that.
    """
    batch_id = batch_id or uuid4().hex
    parsed_pages = materialize(parse_pages(ensure_parallelism(pages)))
    failures_table = failed_requests(pages.sparkSession, failures_path)
    sent_count, failed_count = run_concurrently(
        pages.sparkSession,
        lambda: log.append(pages_to_messages(parsed_pages), batch_id),
        lambda: failures_table.append(
            parsed_pages.filter(has_failed()), batch_id, keep_empty=False
        ),
    )
    if failed_count:
        logger.warning(
            "%d requests failed and are listed in %s", failed_count, failures_path
        )
    logger.info("sent %d messages", sent_count)
    return IngestResult(sent_count, failed_count)


def ingest_from_cursor(
    pages: DataFrame, log: MessageLog, cursor: Cursor, stop: int | None = None
) -> int:
    """Send one message per position from the cursor up to `stop`, then checkpoint the cursor.

    Duplicate positions are resolved by lowest page offset, then lowest fetch ID. Failed and
    empty pages never advance the cursor. Returns the number of messages sent.
    """
    return send_and_advance(
        _deduplicate_deliveries(pages, cursor.position(), stop), log, cursor
    )


def send_and_advance(messages: DataFrame, log: MessageLog, cursor: Cursor) -> int:
    """Send the messages at or after the cursor, and advance it once they are committed."""
    # A crash between sending and checkpointing leaves the log one batch ahead of the cursor.
    if (uncheckpointed := log.recall(cursor.batch())) is not None:
        cursor.advance(uncheckpointed)
    new_messages = messages.filter(source_position() >= cursor.position())
    sent_count = log.append(new_messages, cursor.batch())
    if sent_count:
        committed = log.recall(cursor.batch())
        cursor.advance(new_messages if committed is None else committed)
    logger.info("sent %d messages", sent_count)
    return sent_count


def ingest_export(
    records: DataFrame, log: MessageLog, batch_id: str | None = None
) -> int:
    """Send each typed, nested record as one JSON message. Returns the number of messages sent."""
    sent_count = log.append(encode_records(records), batch_id)
    logger.info("sent %d messages", sent_count)
    return sent_count


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all recorded pages to a new log and return its messages."""
    base_dir = create_scratch_dir(spark, "ingest")
    log = ParquetLog(spark, f"{base_dir}/log", TOPIC)
    ingest(load(spark, data_dir, "api_pages"), log, f"{base_dir}/failed_requests")
    return _read_decoded_messages(log).select(
        "fetch_id", "item_index", "page_offset", "idbase", "payload"
    )


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each recorded position once over several runs and return the final log.

    The first run stops halfway. Later runs resume from the cursor until no new records remain.
    """
    base_dir = create_scratch_dir(spark, "ingest")
    log = ParquetLog(spark, f"{base_dir}/log", TOPIC)
    cursor = Cursor(spark, f"{base_dir}/cursor")
    pages = load(spark, data_dir, "api_pages")
    midpoint = (pages.agg(F.max("page_offset")).first()[0] or 0) // 2
    ingest_from_cursor(pages, log, cursor, stop=midpoint)
    while ingest_from_cursor(pages, log, cursor):
        pass
    position = source_position().alias("source_position")
    return _read_decoded_messages(log).select(position, "fetch_id", "idbase", "payload")


def records_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tree register export into a new log and return the decoded messages."""
    log = ParquetLog(spark, create_scratch_dir(spark, "log"), TOPIC)
    ingest_export(load(spark, data_dir, "tree_records"), log)
    decoded = parse_messages(
        log.read(), ["idbase", "espece", HEIGHT, "lon", "lat"], ["payload"]
    )
    text = F.col("payload").cast("string")
    values = F.map_values(F.from_json(text, "map<string, string>"))
    null_count = F.array_size(F.filter(values, lambda value: value.isNull()))
    return decoded.withColumns({"payload": text, "null_fields": null_count})


def _deduplicate_deliveries(
    pages: DataFrame, start: int, stop: int | None
) -> DataFrame:
    # A page may contain more records than requested, but its byte length is an upper bound on
    # the record count. Use that to prune pages before the cursor without parsing them.
    pages = pages.filter(F.col("page_offset") + F.octet_length("body") > start)
    in_range = source_position() >= start
    if stop is not None:
        pages = pages.filter(F.col("page_offset") < stop)
        in_range &= source_position() < stop
    messages = pages_to_messages(parse_pages(pages)).filter(in_range)
    first_delivery = first_by(messages.columns, ["page_offset", "fetch_id"])
    return (
        messages.groupBy(source_position())
        .agg(first_delivery.alias("first"))
        .select("first.*")
    )


def _read_decoded_messages(log: MessageLog) -> DataFrame:
    messages = parse_messages(log.read(), ["idbase"], keep=[*MESSAGE_ORIGIN, "payload"])
    return messages.withColumn("payload", F.col("payload").cast("string"))
