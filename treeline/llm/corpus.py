"""Helpers for loading a corpus, building row keys and materialising derived data."""

from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.operators.combine import null_safe_join
from treeline.session import default_settings
from treeline.sources.datasets import table_path
from treeline.sources.scratch import create_scratch_dir

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

# Broadcast up to this many fixed-width keys; use a shuffle join above that.
MAX_BROADCAST_KEYS = 500_000

# Clean up shuffle files after each write, and send rows to Python in small Arrow batches.
LOW_FOOTPRINT_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return text_or_empty(column).cast("binary")


def row_key() -> Column:
    """Build a composite key that distinguishes documents even if `doc_id` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def join_metadata(df: DataFrame, metadata: DataFrame, key: str, how: str) -> DataFrame:
    """Join a wide `df` to materialised, fixed-width `metadata`, broadcasting it if it is small."""
    can_broadcast = metadata.count() <= MAX_BROADCAST_KEYS
    return null_safe_join(
        df, F.broadcast(metadata) if can_broadcast else metadata, [key], how
    )


def store(df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Materialise `df` as Parquet in an empty `output_dir`, by default a new scratch directory."""
    spark = df.sparkSession
    output_dir = output_dir or create_scratch_dir(spark, "rows")
    with default_settings(spark, LOW_FOOTPRINT_WRITE_CONF):
        df.write.mode("append").parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark `uri` to a PyArrow filesystem and path that a task can open."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
