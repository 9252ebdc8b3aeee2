"""The five result tables, to which each publish run appends a timestamped snapshot."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treeline.sources.filesystem import Location
from treeline.sources.tables import BATCH_COLUMN, BatchTable, Commit, StagedWrite

TIMESTAMP_COLUMN = "timestamp"

# Size limits of the tables' VARCHAR and INT columns.
TEXT_LIMITS = {"arrondissement": 50, "espece": 100, "remarquable": 10}
COUNT_LIMIT = 2**31 - 1

_BATCH_FORMAT = "%Y%m%dT%H%M%S.%f"


@dataclass(frozen=True, eq=False)
class ResultTable:
    """A table definition: its name and its report's columns and types, excluding the timestamp."""

    name: str
    columns: Mapping[str, str]

    def schema(self, bounded: bool = True) -> StructType:
        """Return the storage schema. A bounded table stores counts as 32-bit integers."""
        schema = StructType()
        for name, dtype in self.columns.items():
            schema.add(name, "integer" if bounded and dtype == "long" else dtype)
        return schema.add(TIMESTAMP_COLUMN, "timestamp_ntz")

    def fits(self) -> Column:
        """Return a predicate for rows that fit the bounded table without truncation or overflow."""
        # Byte length is O(1), so check it first and count characters only for long strings.
        length_checks = (
            f"({name} IS NULL OR octet_length({name}) <= {limit} OR length({name}) <= {limit})"
            for name, limit in TEXT_LIMITS.items()
            if name in self.columns
        )
        overflow_checks = (
            f"`{n}` <= {COUNT_LIMIT}"
            for n, dtype in self.columns.items()
            if dtype == "long"
        )
        return F.expr(" AND ".join([*length_checks, *overflow_checks]))


BY_DISTRICT = ResultTable(
    "trees_by_arrondissement", {"arrondissement": "string", "total_trees": "long"}
)
BY_SPECIES = ResultTable("trees_by_species", {"espece": "string", "count": "long"})
HEIGHT_STATS = ResultTable(
    "trees_height_stats",
    {
        "espece": "string",
        "avg_height": "double",
        "max_height": "double",
        "min_height": "double",
        "count": "long",
    },
)
REMARKABLE_STATS = ResultTable(
    "trees_remarkable_stats",
    {"arrondissement": "string", "total_trees": "long", "remarkable_trees": "long"},
)
GEO_DATA = ResultTable(
    "trees_geo_data",
    {
        "lat": "double",
        "lon": "double",
        "arrondissement": "string",
        "espece": "string",
        "hauteur": "double",
        "remarquable": "string",
    },
)
RESULT_TABLES = (BY_DISTRICT, BY_SPECIES, HEIGHT_STATS, REMARKABLE_STATS, GEO_DATA)


class ResultStore(ABC):
    """A storage backend for the result tables, with atomic and idempotent snapshot writes."""

    bounded = True
    """Whether the tables limit string lengths and count values."""

    @abstractmethod
    def create(self, table: ResultTable) -> None:
        """Create `table` if it does not exist."""

    @abstractmethod
    def stamps(self, table: ResultTable) -> set[datetime]:
        """Return the timestamps of the snapshots in `table`."""

    @abstractmethod
    def stage(
        self, table: ResultTable, df: DataFrame, timestamps: Collection[datetime]
    ) -> StagedWrite:
        """Stage an `append`. Its rows are not visible to readers until the commit."""

    def append(
        self, table: ResultTable, df: DataFrame, timestamps: Collection[datetime]
    ) -> int:
        """Append the rows for any `timestamps` not yet in `table` and return the number written."""
        with self.stage(table, df, timestamps) as commit:
            return commit()

    @abstractmethod
    def read(self, table: ResultTable) -> DataFrame:
        """Read all snapshots of `table`, or return an empty DataFrame if it does not exist."""


class ParquetResultStore(ResultStore):
    """Result tables stored as Parquet directories with one partition per snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str | None = None,
        bounded: bool = True,
    ):
        """If `database` is set, the tables are also registered in Spark's catalog for SQL access."""
        self.spark = spark
        self.folder = Location(spark, path)
        self.database = database
        self.bounded = bounded

    def create(self, table: ResultTable) -> None:
        table_dir = self._stored(table).folder
        table_dir.make()
        if self.database is None:
            return
        column_defs = ", ".join(
            (
                f"`{field.name}` VARCHAR({TEXT_LIMITS[field.name]})"
                if self.bounded and field.name in TEXT_LIMITS
                else f"`{field.name}` {field.dataType.simpleString()}"
            )
            for field in table.schema(self.bounded)
        )
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
            {"name": self.database, "path": self.folder.uri},
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({column_defs}, {BATCH_COLUMN} STRING) "
            f"USING parquet PARTITIONED BY ({BATCH_COLUMN}) LOCATION :path",
            {"name": f"{self.database}.{table.name}", "path": table_dir.uri},
        )

    def stamps(self, table: ResultTable) -> set[datetime]:
        return {
            datetime.strptime(name, _BATCH_FORMAT)
            for name in self._stored(table).batches()
        }

    @contextmanager
    def stage(
        self, table: ResultTable, df: DataFrame, timestamps: Collection[datetime]
    ) -> Iterator[Commit]:
        with stage_snapshots(self._stored(table), df, timestamps) as commit_files:

            def commit() -> int:
                row_count = commit_files()
                self._update_catalog(table)
                return row_count

            yield commit

    def read(
        self, table: ResultTable, timestamps: Collection[datetime] | None = None
    ) -> DataFrame:
        """Read the snapshots with the given timestamps, defaulting to all that are not retired."""
        timestamps = self.live_stamps(table) if timestamps is None else timestamps
        return self._stored(table).read(map(stamp_name, sorted(timestamps)))

    def live_stamps(self, table: ResultTable) -> set[datetime]:
        """Return the timestamps of the snapshots in `table` that are not retired."""
        retired = (
            datetime.strptime(name, _BATCH_FORMAT)
            for name in self._retired(table).names()
        )
        return self.stamps(table).difference(retired)

    def retire(self, table: ResultTable, timestamps: Collection[datetime]) -> None:
        """Soft-delete snapshots by writing tombstones to the table's `_retired` directory.

        Retired snapshots are never read or published again. Their files were written by
        other runs, so reclaiming the space is left to the storage administrator.
        """
        for ts in timestamps:
            (self._retired(table) / stamp_name(ts)).make()
        self._update_catalog(table)

    def _retired(self, table: ResultTable) -> Location:
        return self.folder / f"{table.name}/_retired"

    def _update_catalog(self, table: ResultTable) -> None:
        if self.database is None:
            return
        qualified_name = f"{self.database}.{table.name}"
        self.spark.catalog.recoverPartitions(qualified_name)
        if retired_partitions := [
            f"PARTITION ({BATCH_COLUMN} = '{batch_id}')"
            for batch_id in self._retired(table).names()
        ]:
            statement = f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS {', '.join(retired_partitions)}"
            self.spark.sql(statement, {"name": qualified_name})

    def _stored(self, table: ResultTable) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder.uri}/{table.name}", table.schema(self.bounded)
        )


def stamp_name(stamp: datetime) -> str:
    """Format a timestamp as a path-safe name that sorts chronologically."""
    return stamp.strftime(_BATCH_FORMAT)


def stage_snapshots(
    batch_table: BatchTable, df: DataFrame, timestamps: Collection[datetime]
) -> StagedWrite:
    """Stage `df`, skipping existing snapshots. Every row's timestamp must be in `timestamps`."""
    batch_ids = [stamp_name(ts) for ts in set(timestamps)]
    # Column equivalent of `stamp_name`. Avoids `date_format`, which applies the session time zone.
    timestamp_str = F.col(TIMESTAMP_COLUMN).cast("string")
    seconds = F.translate(timestamp_str.substr(1, 19), " -:", "T")
    fraction = F.rpad(timestamp_str.substr(21, 6), 6, "0")
    return batch_table.stage(df, batch_ids, F.concat_ws(".", seconds, fraction))
