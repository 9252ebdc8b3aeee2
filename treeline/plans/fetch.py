"""Fetch records from a live paginated API, as typed rows or into the message log."""

import logging
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from treeline.operators.intervals import intervals_to_pages
from treeline.operators.pages import pages_to_messages, source_position
from treeline.operators.records import parse_messages
from treeline.plans.ingest import Cursor, failed_requests, send_and_advance
from treeline.plans.sweep import PAGES_PER_STEP
from treeline.sources.message_log import MessageLog
from treeline.sources.paged_service import PagedService, PageError, page_offsets
from treeline.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)


def fetch_messages(
    spark: SparkSession,
    service: PagedService,
    start: int,
    end: int,
    skip_failed: bool = False,
    failures_path: str | None = None,
) -> DataFrame:
    """Fetch one message per record in the range [`start`, `end`), which must exist in the source.

    Each page is requested once and materialized, so later steps do not call the service again.
    A failed or incomplete page raises `PageError` unless `skip_failed` is set.
    In both cases, requests that returned no records are written to `failures_path`.
    """
    parsed_pages = _fetch_pages(
        service, page_offsets(spark, start, end, service.limit), failures_path
    )
    expected_count = F.least(F.lit(service.limit), end - F.col("page_offset"))
    page_counts = parsed_pages.groupBy("page_offset").agg(
        F.max("records").alias("records")
    )
    incomplete_pages = page_counts.filter(F.col("records") < expected_count)
    count, first_offset = incomplete_pages.agg(
        F.count("*"), F.min("page_offset")
    ).first()
    if count:
        error_message = (
            f"{count} pages failed or fell short, the first at offset {first_offset}"
        )
        if not skip_failed:
            raise PageError(error_message)
        logger.warning(error_message)
    return pages_to_messages(parsed_pages).filter(F.col("item_index") < expected_count)


def scan_service(
    spark: SparkSession,
    service: PagedService,
    start: int = 0,
    end: int | None = None,
    skip_failed: bool = False,
    extra_fields: Sequence[StructField] = (),
) -> DataFrame:
    """Read the service as flat tree rows, each with its `page_offset` and `item_index`.

    Reads from offset `start` to the last record or to `end`, whichever comes first.
    `extra_fields` declares fields to parse in addition to the tree record schema.
    """
    end = service.find_end(start, end, skip_failed)
    messages = fetch_messages(spark, service, start, end, skip_failed)
    return parse_messages(
        messages, keep=["page_offset", "item_index"], extra=extra_fields
    )


def ingest_service(
    spark: SparkSession,
    service: PagedService,
    log: MessageLog,
    cursor: Cursor,
    end: int | None = None,
    skip_failed: bool = False,
    pages_per_step: int = PAGES_PER_STEP,
    failures_path: str | None = None,
) -> int:
    """Publish the service's records from the cursor onward. Returns the number of messages sent.

    The cursor is checkpointed every `pages_per_step` pages, which limits how much the next
    run has to refetch after a failure.
    """
    start = cursor.position()
    end = service.find_end(start, end, skip_failed)
    sent_count = 0
    while start < end:
        stop = min(start + pages_per_step * service.limit, end)
        previous_position = cursor.position()
        with scratch_scope():
            messages = fetch_messages(
                spark, service, start, stop, skip_failed, failures_path
            )
            sent_count += send_and_advance(messages, log, cursor)
        start = stop if cursor.position() == previous_position else cursor.position()
    return sent_count


@scratch_scope()
def refetch_gaps(
    service: PagedService,
    log: MessageLog,
    cursor: Cursor,
    failures_path: str | None = None,
) -> int:
    """Backfill positions that the cursor skipped and that are still missing from the log.

    Returns the number of messages sent. Pages that fail again are retried on the next call.
    """
    page_offset = F.col("page_offset")
    positions = F.explode(
        F.sequence(page_offset, page_offset + F.col("page_limit") - 1)
    ).alias("position")
    skipped = intervals_to_pages(cursor.passed_over(), service.limit).select(
        page_offset, positions
    )
    published = log.read().select(source_position().alias("position"))
    missing = materialize(skipped.join(published, "position", "left_anti"))

    parsed_pages = _fetch_pages(
        service,
        missing.select(page_offset, F.lit(0).alias("tried")).distinct(),
        failures_path,
    )
    messages = pages_to_messages(parsed_pages).withColumn("position", source_position())
    sent_count = log.append(
        messages.join(missing, ["page_offset", "position"], "left_semi")
    )
    logger.info("recovered %d of %d missing records", sent_count, missing.count())
    return sent_count


def _fetch_pages(
    service: PagedService, offsets: DataFrame, failures_path: str | None
) -> DataFrame:
    parsed_pages = materialize(service.ask(offsets))
    if failures_path:
        failures_table = failed_requests(offsets.sparkSession, failures_path)
        failures_table.append(
            parsed_pages.filter("outcome <> 'ok'"), uuid4().hex, keep_empty=False
        )
    return parsed_pages
