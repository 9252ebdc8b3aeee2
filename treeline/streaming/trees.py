"""Per-tree streaming jobs: deduplication, latest state, change feed and register validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treeline.functions.values import changed_fields
from treeline.operators.combine import null_safe_join
from treeline.operators.latest import get_latest_per_tree
from treeline.operators.ordered import with_previous_row
from treeline.operators.pruning import near_values
from treeline.operators.records import parse_messages
from treeline.schemas import (
    FLAT_SCHEMA,
    GIRTH,
    HEIGHT,
    MESSAGE_ID,
    MESSAGE_ORDER,
    MESSAGE_SCHEMA,
)
from treeline.sources.datasets import load_register
from treeline.sources.scratch import materialize
from treeline.sources.tables import DELETED_COLUMN, BatchTable, VersionedTable
from treeline.streaming.job import StatefulJob, StreamJob
from treeline.streaming.repeats import first_sightings
from treeline.streaming.replay import rebuild_from_log

TRACKED_FIELDS = ("arrondissement", "espece", GIRTH, HEIGHT, "remarquable")

_ORDER_FIELDS = [MESSAGE_SCHEMA[name] for name in MESSAGE_ORDER]


class DistinctRecords(StatefulJob):
    """Emits deduplicated records with a non-null id, comparing parsed values, not raw bytes."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(
            spark, base_dir, BatchTable(spark, f"{base_dir}/records", FLAT_SCHEMA)
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return first_sightings(
            parse_messages(source).filter(F.col("idbase").isNotNull())
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.append(batch_df, batch_id)


class CurrentTrees(StatefulJob):
    """Keeps each tree's latest message by send time. Late-arriving older messages are ignored."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = StructType([*FLAT_SCHEMA, *_ORDER_FIELDS])
        super().__init__(
            spark,
            base_dir,
            VersionedTable(spark, f"{base_dir}/trees", schema, ["idbase"]),
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return get_latest_per_tree(
            parse_messages(source, keep=MESSAGE_ORDER), MESSAGE_ORDER
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.upsert(batch_df, batch_id)


class ChangeFeed(StreamJob):
    """Records messages whose tracked fields differ from the same tree's previous message.

    A late message can fall between any two stored ones, and so insert, update or delete the
    change after it. The job therefore stores the tracked fields of every message and recomputes
    changes for each tree in a batch, starting at its earliest new message. The history is sorted
    by tree id, so a batch affecting only a few trees can skip most data pages.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        history_fields = [FLAT_SCHEMA[name] for name in ("idbase", *TRACKED_FIELDS)]
        self._history = BatchTable(
            spark, f"{base_dir}/history", StructType(_ORDER_FIELDS + history_fields)
        )
        schema = (
            "msg_partition bigint, msg_offset bigint, idbase string, msg_ts timestamp_ntz, "
            "previous_ts timestamp_ntz, changed_fields string"
        )
        self._feed = VersionedTable(spark, f"{base_dir}/feed", schema, keys=MESSAGE_ID)

    def transform(self, source: DataFrame) -> DataFrame:
        messages = parse_messages(
            source, ["idbase", *TRACKED_FIELDS], keep=MESSAGE_ORDER
        )
        return messages.filter(F.col("idbase").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        self._history.append(
            batch_df.distinct().sortWithinPartitions("idbase", *MESSAGE_ORDER), batch_id
        )
        if not self._feed.has(batch_id):
            self._feed.upsert(self._revisions(self._history.read([batch_id])), batch_id)

    def result(self) -> DataFrame:
        return self._feed.read()

    def _revisions(self, new_messages: DataFrame) -> DataFrame:
        sort_key = F.struct(*MESSAGE_ORDER)
        previous = F.col("previous")
        # Materializing gives Spark size statistics, so a small batch avoids shuffling the history.
        earliest = materialize(
            new_messages.groupBy("idbase").agg(F.min("msg_ts").alias("revise_from"))
        )
        pruned_history = near_values(self._history.read(), earliest, "idbase")
        history = null_safe_join(pruned_history, earliest, ["idbase"])
        needs_recompute = F.col("msg_ts") >= F.col("revise_from")
        last_unaffected = get_latest_per_tree(
            history.filter(~needs_recompute), MESSAGE_ORDER
        )
        with_previous = with_previous_row(
            history.filter(needs_recompute).unionByName(last_unaffected),
            keys=["idbase"],
            order=MESSAGE_ORDER,
            columns=[*MESSAGE_ORDER, *TRACKED_FIELDS],
        )
        # Skip cross-batch duplicates (same sort key) and each tree's first message (no predecessor).
        previous_sort_key = F.struct(*(previous[name] for name in MESSAGE_ORDER))
        has_distinct_predecessor = previous.isNotNull() & (
            previous_sort_key != sort_key
        )
        changes = changed_fields(previous, F.struct(*TRACKED_FIELDS), TRACKED_FIELDS)
        return (
            with_previous.filter(needs_recompute & has_distinct_predecessor)
            .withColumns({"previous_ts": previous.msg_ts, "changed_fields": changes})
            .withColumn(DELETED_COLUMN, F.col("changed_fields") == "")
        )


class RegisterCheck(StreamJob):
    """Alerts on messages with an unknown tree or a district or species mismatch with the register."""

    _COMPARED = ("arrondissement", "espece")

    def __init__(self, spark: SparkSession, base_dir: str, register: DataFrame):
        """Build the lookup table from each tree's latest entry in the `register` export."""
        super().__init__(spark, base_dir)
        entry_columns = ("record_id", *self._COMPARED)
        entries = get_latest_per_tree(
            register.select("idbase", *entry_columns), ["record_id"]
        )
        entries = entries.select("idbase", F.struct(*entry_columns).alias("entry"))
        self._entries = materialize(entries.sortWithinPartitions("idbase"))
        schema = "msg_partition bigint, msg_offset bigint, idbase string, alert string, record_id bigint"
        self._alerts = BatchTable(spark, f"{base_dir}/alerts", schema)

    def transform(self, source: DataFrame) -> DataFrame:
        messages = parse_messages(source, ["idbase", *self._COMPARED], keep=MESSAGE_ID)
        return messages.filter(F.col("idbase").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        entry = F.col("entry")
        alert = (
            F.when(entry.isNull(), "unknown_tree")
            .when(
                ~entry.arrondissement.eqNullSafe(F.col("arrondissement")),
                "district_differs",
            )
            .when(~entry.espece.eqNullSafe(F.col("espece")), "species_differs")
        )
        # Deduplicate before the register join so each (id, district, species) is looked up once.
        batch_df = materialize(batch_df.distinct())
        check_columns = ["idbase", *self._COMPARED]
        conflicts = (
            batch_df.select(*check_columns)
            .distinct()
            .join(near_values(self._entries, batch_df, "idbase"), "idbase", "left")
            .select(*check_columns, alert.alias("alert"), "entry.record_id")
            .filter(F.col("alert").isNotNull())
        )
        # Alerts are rare, so deduplicate only the alerts across batches rather than all messages.
        existing_alerts = near_values(self._alerts.read(), batch_df, "msg_offset")
        new_alerts = null_safe_join(batch_df, conflicts, check_columns).join(
            existing_alerts, list(MESSAGE_ID), "left_anti"
        )
        self._alerts.append(new_alerts, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full message log and return the deduplicated tree records."""
    return rebuild_from_log(spark, data_dir, DistinctRecords)


def stream_current_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full message log and return each tree's latest state."""
    return rebuild_from_log(spark, data_dir, CurrentTrees)


def stream_tree_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full message log and return district, species, size and remarkable flag changes."""
    return rebuild_from_log(spark, data_dir, ChangeFeed)


def stream_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full message log and return alerts for conflicts with the register export."""
    job_factory = partial(RegisterCheck, register=load_register(spark, data_dir))
    return rebuild_from_log(spark, data_dir, job_factory)
