"""Scratch directories on storage shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from treeline.sources.filesystem import TemporaryFolder

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="treeline-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in a `with` block or decorated function.

    DataFrames that outlive the scope must not read from these directories.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory, kept until its `scratch_scope` or the application ends."""
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), label)
    if (cleanup := _cleanup.get()) is not None:
        cleanup.callback(scratch_dir.discard)
    return scratch_dir.uri


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a new scratch directory and read it back, so it is computed only once.

    The copy survives executor loss and truncates the lineage. Parquet also enables downstream
    column pruning and gives the planner an accurate size for broadcast join decisions.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark, "rows")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
