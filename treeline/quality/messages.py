"""Message log checks: invalid payloads, schema drift, offset gaps and late messages."""

import logging
from collections.abc import Iterable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from treeline.functions.json_text import (
    is_json,
    mark_strings,
    parse_json_strict,
    type_codes,
    type_name,
    unmark_string,
    decode_utf8,
)
from treeline.functions.reuse import with_column_once
from treeline.functions.times import seconds_between
from treeline.operators.ordered import slice_by_width, with_running_totals
from treeline.operators.records import (
    RECORD,
    has_type_mismatch,
    record_fields,
    with_parsed_record,
)
from treeline.schemas import MESSAGE_ID, MESSAGE_ORDER, RECORD_SCHEMA
from treeline.session import run_concurrently
from treeline.sources.datasets import load
from treeline.sources.landing import LandingFolder
from treeline.sources.scratch import materialize, create_scratch_dir, scratch_scope
from treeline.sources.tables import BatchTable

logger = logging.getLogger(__name__)


class ValidationCounts(NamedTuple):
    """Counts of rows that passed validation and rows that were quarantined."""

    passed: int
    quarantined: int


def classify_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate and flatten messages, populating `reason` and `payload` for invalid ones.

    The reason is the first of `no_payload`, `not_json`, `not_object`, `wrong_type` and
    `no_id` that applies. Only messages flagged by the first parse are parsed again.
    """
    payload = F.col("payload")
    parse_error = F.when(is_json(decode_utf8(payload)), "not_object").otherwise(
        "not_json"
    )
    reason = (
        F.when(payload.isNull() | (F.length(payload) == 0), "no_payload")
        .when(F.col(RECORD).isNull(), parse_error)
        .when(has_type_mismatch(), "wrong_type")
        .when(F.col(RECORD).idbase.isNull(), "no_id")
    )
    # Rows with the same partition and offset are identical, so a hash aggregate deduplicates them.
    deduplicated = messages.select(*MESSAGE_ID, payload).distinct()
    return (
        with_parsed_record(deduplicated)
        .select(*MESSAGE_ID, *record_fields(), reason.alias("reason"), payload)
        .withColumn("payload", F.when(F.col("reason").isNotNull(), payload))
    )


class Quarantine(BatchTable):
    """Table of invalid messages and their raw payloads. Reads exclude `released` messages."""

    def __init__(self, spark: SparkSession, path: str):
        key_schema = "msg_partition bigint, msg_offset bigint"
        super().__init__(spark, path, f"{key_schema}, reason string, payload binary")
        self.released = BatchTable(
            spark, f"{path}/_released", f"{key_schema}, reason string"
        )

    def read(self, batches: Iterable[str] | None = None) -> DataFrame:
        return (
            super()
            .read(batches)
            .join(self.released.read(), list(MESSAGE_ID), "left_anti")
        )


def get_quarantine_table(spark: SparkSession, path: str) -> Quarantine:
    """Return the message quarantine table at `path`."""
    return Quarantine(spark, path)


@scratch_scope()
def land_checked(
    messages: DataFrame,
    landing: LandingFolder,
    quarantine_path: str,
    batch: str | None = None,
) -> ValidationCounts:
    """Write valid messages to the landing folder and invalid ones to quarantine, never both."""
    batch = batch or uuid4().hex
    classified = materialize(classify_messages(messages))
    is_invalid = F.col("reason").isNotNull()
    quarantine = get_quarantine_table(messages.sparkSession, quarantine_path)
    counts = run_concurrently(
        messages.sparkSession,
        lambda: landing.append(classified.filter(~is_invalid), batch),
        lambda: quarantine.append(classified.filter(is_invalid), batch),
    )
    logger.info("landed %d messages and quarantined %d", *counts)
    return ValidationCounts(*counts)


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return message counts and first/last seen times per top-level payload key and JSON type.

    Messages are pre-aggregated by their lists of keys and types. These have low cardinality,
    so only a few lists need to be exploded.
    """
    map_schema = MapType(StringType(), StringType())
    parsed = parse_json_strict(mark_strings(decode_utf8(F.col("payload"))), map_schema)
    shape = [
        F.map_keys("fields").alias("keys"),
        type_codes(F.map_values("fields")).alias("types"),
    ]
    shape_stats = (
        with_column_once(messages, "fields", parsed)
        .select(*MESSAGE_ORDER, *shape)
        .distinct()
        .groupBy("keys", "types")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_ts").alias("first_seen"),
            F.max("msg_ts").alias("last_seen"),
        )
    )
    # The parser preserves duplicate keys; the last occurrence takes precedence.
    position_from_end = F.array_position(F.reverse("keys"), F.col("key")).cast("int")
    return (
        shape_stats.withColumn("key", F.explode(F.array_distinct("keys")))
        .groupBy(
            unmark_string(F.col("key")).alias("field_name"),
            type_name(F.substring("types", -position_from_end, 1)).alias("json_type"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", F.col("field_name").isin(RECORD_SCHEMA.names))
    )


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Count missing offsets, redeliveries and late messages per log partition.

    A message is late if one at a lower offset has a later timestamp. Logs have few partitions,
    so each is split into offset ranges to avoid processing it in a single task.
    """
    deduplicated = messages.groupBy(*MESSAGE_ORDER).agg(
        F.count("*").alias("deliveries")
    )
    with_running_max = with_running_totals(
        slice_by_width(deduplicated, "msg_offset"),
        keys=["msg_partition"],
        order=["msg_offset"],
        maxima={"sent_before": "msg_ts"},
    )
    lateness = seconds_between(F.col("msg_ts"), F.col("sent_before"))
    count = F.count("*")
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return with_running_max.groupBy("msg_partition").agg(
        count.alias("messages"),
        (F.sum("deliveries") - count).alias("redeliveries"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - count).alias("missing_offsets"),
        F.count_if(lateness > 0).alias("late_messages"),
        F.floor(F.greatest(F.max(lateness), F.lit(0)) * 1000)
        .cast("long")
        .alias("max_lateness_ms"),
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the log's valid messages and return the invalid ones with their rejection reasons."""
    base_dir = create_scratch_dir(spark, "quarantine")
    landing = LandingFolder(spark, f"{base_dir}/landing")
    quarantine_path = f"{base_dir}/quarantine"
    land_checked(load(spark, data_dir, "tree_messages"), landing, quarantine_path)
    return get_quarantine_table(spark, quarantine_path).read()


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile observed payload keys and types to show what the declared schema drops."""
    return profile_payload_fields(load(spark, data_dir, "tree_messages"))


def log_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition of the message log for offset gaps, duplicates and late messages."""
    return audit_partitions(load(spark, data_dir, "tree_messages"))
