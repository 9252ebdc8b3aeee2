"""Loaders for the input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from treeline.operators.records import flatten_point
from treeline.schemas import (
    EXPORT_SCHEMA,
    FILE_SCHEMA,
    LANDED_SCHEMA,
    MESSAGE_ORIGIN,
    MESSAGE_SCHEMA,
    PAGE_SCHEMA,
    REPLY_SCHEMA,
    RUN_SCHEMA,
)

TABLES = {
    "api_pages": PAGE_SCHEMA,
    "tree_messages": StructType(
        [f for f in MESSAGE_SCHEMA if f.name not in MESSAGE_ORIGIN]
    ),
    "landing_files": FILE_SCHEMA,
    "landed_trees": LANDED_SCHEMA,
    "tree_records": EXPORT_SCHEMA,
    "publish_runs": RUN_SCHEMA,
    "service_replies": REPLY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def load_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the append-only landing table: `row_id`, `landed_at` and the flattened columns."""
    return load(spark, data_dir, "landed_trees")


def load_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full register export: `record_id` and the flattened columns."""
    return flatten_point(load(spark, data_dir, "tree_records"))
