"""Derive the latest state of each tree from the landing table and the message log."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treeline.operators.latest import last_by, get_latest_per_tree
from treeline.operators.records import parse_messages
from treeline.schemas import FLAT_COLUMNS, FLAT_SCHEMA, LANDING_ORDER, MESSAGE_ORDER
from treeline.sources.datasets import load, load_landed
from treeline.sources.scratch import create_scratch_dir
from treeline.sources.tables import VersionedTable, save_table


def get_latest_tree_states(landed: DataFrame) -> DataFrame:
    """Return each tree's latest row, with its first and last landing times and its row count."""
    grouped_by_tree = landed.filter(F.col("idbase").isNotNull()).groupBy("idbase")
    states = grouped_by_tree.agg(
        last_by(FLAT_COLUMNS, LANDING_ORDER).alias("state"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count("*").alias("landings"),
    )
    return states.select("state.*", "first_landed_at", "last_landed_at", "landings")


class TreeTable:
    """A persisted table with one row per tree, maintained by upserting messages.

    `updated_at` is the timestamp of a row's state. `action` records its last operation: `kept`
    from the initial load, or `inserted` or `updated` by a merge.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType(list(FLAT_SCHEMA)).add("updated_at", "timestamp_ntz")
        self._table = VersionedTable(
            spark, path, schema.add("action", "string"), keys=["idbase"]
        )

    def start_from(self, landed: DataFrame) -> None:
        """Initialise the table with each tree's latest landed row. Subsequent calls are no-ops."""
        trees = get_latest_per_tree(landed, LANDING_ORDER).withColumnRenamed(
            "landed_at", "updated_at"
        )
        self._table.replace(trees.withColumn("action", F.lit("kept")), "start")

    def merge(self, messages: DataFrame) -> None:
        """Upsert each tree's latest message if it is newer than the stored state.

        Only changed rows are written, and they are committed atomically.
        """
        latest_messages = get_latest_per_tree(
            parse_messages(messages, keep=MESSAGE_ORDER), MESSAGE_ORDER
        )
        stored_at = F.col("updated_at")
        sent_at = F.col("msg_ts")
        action = F.when(stored_at.isNull(), "inserted").otherwise("updated")
        changes = (
            latest_messages.join(
                self.read().select("idbase", stored_at), "idbase", "left"
            )
            .filter(stored_at.isNull() | (sent_at > stored_at))
            .withColumns({"action": action, "updated_at": sent_at})
        )
        self._table.upsert(changes, uuid4().hex)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._table.read()


def current_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landing table to each tree's latest state and save the result."""
    states = get_latest_tree_states(load_landed(spark, data_dir))
    return save_table(states, f"{create_scratch_dir(spark, 'inventory')}/current_trees")


def upsert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a table from the landed rows, upsert the message log and return the result."""
    tree_table = TreeTable(spark, create_scratch_dir(spark, "inventory"))
    tree_table.start_from(load_landed(spark, data_dir))
    tree_table.merge(load(spark, data_dir, "tree_messages"))
    return tree_table.read()
