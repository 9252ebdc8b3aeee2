"""Parquet tables with atomic, idempotent writes that are safe to retry after a crash.

Rows are staged in a hidden directory and committed with a single rename, so readers never see
a partial write. Each write has an ID, and an ID that is already committed is skipped.
Like Spark's own streaming checkpoints, this needs atomic renames and one writer per table.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from treeline.operators.combine import null_safe_join_condition, union_all
from treeline.operators.latest import get_latest_rows
from treeline.session import run_concurrently
from treeline.sources.filesystem import Location, StagedFolder

BATCH_COLUMN = "batch"
DELETED_COLUMN = "deleted"

# monotonically_increasing_id stores the row number within a task in its lower 33 bits.
ROWS_PER_TASK = 1 << 33

# Commits a staged write and returns the number of rows added.
Commit = Callable[[], int]
StagedWrite = AbstractContextManager[Commit]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .selectExpr(*(_cast("NULL", field) for field in schema))
        .where("false")
    )


def create_df_from_columns(
    spark: SparkSession, schema: str, **columns: Sequence
) -> DataFrame:
    """Create a small DataFrame from driver-side values, avoiding literals in the query plan."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(columns, to_arrow_schema(spark_schema)), spark_schema
    )


def read_file_stream(
    spark: SparkSession,
    folder: Location,
    file_format: str,
    schema: StructType,
    **options: str,
) -> DataFrame:
    """Read the files under `folder` as a stream, regardless of their age on arrival.

    By default, Spark ignores files more than a week older than the newest one it has seen.
    """
    folder.make()
    reader = spark.readStream.options(
        recursiveFileLookup="true", maxFileAge="36500d", **options
    )
    return reader.load(folder.uri, file_format, schema)


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Run `write_fn` on `df` and return the number of rows written, without a second scan."""
    observation = Observation()
    write_fn(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return observation.get["rows"]


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new table and read it back. Fails if `path` exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def commit_in_order(spark: SparkSession, writes: Iterable[StagedWrite]) -> list[int]:
    """Stage `writes` concurrently, commit them sequentially and return their row counts."""
    with ExitStack() as stack:
        commits = run_concurrently(
            spark, *(partial(stack.enter_context, write) for write in writes)
        )
        return [commit() for commit in commits]


class BatchTable:
    """An append-only table with one `batch=<id>` partition directory per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own: dict[str, StagedFolder] = {}

    def batches(self) -> list[str]:
        """Return the sorted IDs of the committed batches."""
        prefix = f"{BATCH_COLUMN}="
        return [
            name[len(prefix) :]
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def has(self, batch_id: str) -> bool:
        """Return whether `batch_id` has been committed."""
        return (self.folder / f"{BATCH_COLUMN}={batch_id}").exists()

    def append(self, df: DataFrame, batch_id: str, keep_empty: bool = True) -> int:
        """Append `df` unless `batch_id` is already committed. Return the number of rows added.

        If `keep_empty` is false, an empty batch is not committed, so its ID can be reused.
        """
        if self.has(batch_id):
            return 0
        with self.folder.staging() as staging_dir:
            row_count = write_and_count(
                self._typed(df), lambda out: out.write.parquet(staging_dir.uri)
            )
            if row_count or keep_empty:
                staging_dir.move_to(self.folder / f"{BATCH_COLUMN}={batch_id}")
                self._own[batch_id] = staging_dir
        return row_count

    def release_before(self, batch_id: str) -> None:
        """Delete the data this instance appended under lower batch IDs. The IDs stay committed."""
        for expired_id in [own_id for own_id in self._own if own_id < batch_id]:
            self._own.pop(expired_id).empty()

    @contextmanager
    def stage(
        self, df: DataFrame, batch_ids: Sequence[str], batch_id_col: Column
    ) -> Iterator[Commit]:
        """Stage the uncommitted `batch_ids` in one Spark job and yield a commit function.

        `batch_id_col` evaluates to the batch ID of each row.
        """
        missing_ids = sorted(set(batch_ids).difference(self.batches()))
        if not missing_ids:
            yield lambda: 0
            return
        pending_df = df.withColumn(BATCH_COLUMN, batch_id_col)
        if len(missing_ids) < len(batch_ids):
            missing_ids_df = create_df_from_columns(
                self.spark, f"{BATCH_COLUMN} string", batch=missing_ids
            )
            pending_df = pending_df.join(missing_ids_df, BATCH_COLUMN, "left_semi")
        # A partitioned write sorts each task's rows, so skip partitioning for a single batch.
        partition_cols = [BATCH_COLUMN] if len(missing_ids) > 1 else []
        with self.folder.staging() as staging_dir:
            row_count = write_and_count(
                self._typed(pending_df, *partition_cols),
                lambda out: out.write.partitionBy(*partition_cols).parquet(
                    staging_dir.uri
                ),
            )

            def commit() -> int:
                batch_dirs = [f"{BATCH_COLUMN}={batch_id}" for batch_id in missing_ids]
                if not partition_cols:
                    staging_dir.move_to(self.folder / batch_dirs[0])
                    return row_count
                for empty_dir in set(batch_dirs).difference(staging_dir.names()):
                    (staging_dir / empty_dir).make()
                staging_dir.move_entries(self.folder, dict(zip(batch_dirs, batch_dirs)))
                return row_count

            yield commit

    def read(self, batch_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        selected_ids = self.batches() if batch_ids is None else batch_ids
        paths = [
            f"{self.folder.uri}/{BATCH_COLUMN}={batch_id}" for batch_id in selected_ids
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _typed(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        return df.selectExpr(
            *extra_cols, *(_cast(f"`{field.name}`", field) for field in self.schema)
        )


class _Version(NamedTuple):
    number: int
    whole: bool
    change: str

    @property
    def batch(self) -> str:
        return f"{self.number:010d}_{'whole' if self.whole else 'delta'}_{self.change}"

    @classmethod
    def of(cls, batch_id: str) -> "_Version":
        number, kind, change_id = batch_id.split("_", 2)
        return cls(int(number), kind == "whole", change_id)


class VersionedTable:
    """A merge-on-read table that supports full overwrites and upserts on `keys`.

    An upsert writes a delta of the changed rows, and reads merge the deltas into the latest
    snapshot. After `max_deltas` upserts, the next one compacts them into a new snapshot to
    keep reads fast. Files are sorted by key, so key filters skip most Parquet pages.

    A writer deletes the data of versions it wrote once two newer snapshots exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        max_deltas: int = 16,
    ):
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._stored = BatchTable(
            spark, path, StructType(list(fields)).add(DELETED_COLUMN, "boolean")
        )
        self._keys = tuple(keys)
        self._max_deltas = max_deltas
        self._written: list[_Version] = []

    def has(self, change_id: str) -> bool:
        """Return whether `change_id` has been applied."""
        return any(version.change == change_id for version in self._versions())

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table state, or its state just before the change with ID `before`."""
        return self._overlay(self._layers(before))

    def replace(self, df: DataFrame, change_id: str) -> None:
        """Overwrite the table with `df`, unless `change_id` has already been applied."""
        if not self.has(change_id):
            self._write(
                df.withColumn(DELETED_COLUMN, F.lit(False)), change_id, whole=True
            )

    def upsert(self, df: DataFrame, change_id: str) -> None:
        """Upsert `df` (one row per key), unless `change_id` has already been applied.

        Rows whose `deleted` column is true are tombstones that delete their key.
        """
        if not self._keys:
            raise ValueError("an upsert needs a table with keys")
        if self.has(change_id):
            return
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, F.lit(False))
        if 0 < len(self._live()) <= self._max_deltas:
            self._write(df, change_id, whole=False)
        else:
            layers = [*self._layers(), df.select(self._stored.schema.names)]
            self.replace(self._overlay(layers), change_id)

    def _versions(self) -> list[_Version]:
        # With a single writer per table, the cached versions stay valid without relisting.
        return self._written or [
            _Version.of(batch_id) for batch_id in self._stored.batches()
        ]

    def _live(self, before: str | None = None) -> list[_Version]:
        versions = list(
            takewhile(lambda version: version.change != before, self._versions())
        )
        snapshot_number = max(
            (version.number for version in versions if version.whole), default=0
        )
        return [version for version in versions if version.number >= snapshot_number]

    def _layers(self, before: str | None = None) -> list[DataFrame]:
        return [self._stored.read([version.batch]) for version in self._live(before)]

    def _write(self, df: DataFrame, change_id: str, whole: bool) -> None:
        history, self._written = self._versions(), []
        version = _Version(history[-1].number + 1 if history else 1, whole, change_id)
        self._stored.append(
            df.sortWithinPartitions(*self._keys, DELETED_COLUMN), version.batch
        )
        self._written = [*history, version]
        if whole and (
            snapshots := [previous for previous in history if previous.whole]
        ):
            self._stored.release_before(snapshots[-1].batch)

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        df, *deltas = layers or [self._stored.read([])]
        if deltas:
            changes = deltas[0]
            if len(deltas) > 1:
                indexed_deltas = (
                    delta.withColumn("layer", F.lit(i))
                    for i, delta in enumerate(deltas)
                )
                changes = get_latest_rows(
                    union_all(indexed_deltas), self._keys, ["layer"]
                ).drop("layer")
            unchanged_df = df.join(
                changes, null_safe_join_condition(df, changes, self._keys), "left_anti"
            )
            df = unchanged_df.unionByName(changes)
        return df.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)


def _cast(sql_expr: str, field: StructField) -> str:
    return f"CAST({sql_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
