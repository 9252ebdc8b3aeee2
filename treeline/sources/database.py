"""JDBC storage for the result tables in a relational database."""

import logging
import secrets
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise
from urllib.parse import urlsplit
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from treeline.functions.times import timestamp_ntz_literal
from treeline.functions.values import is_finite
from treeline.sources.results import (
    GEO_DATA,
    TIMESTAMP_COLUMN,
    TEXT_LIMITS,
    ResultStore,
    ResultTable,
)
from treeline.sources.scratch import create_scratch_dir
from treeline.sources.tables import ROWS_PER_TASK, Commit, create_empty_df

logger = logging.getLogger(__name__)

JDBC_CONFIG_PREFIX = "spark.treeline.jdbc"
STAGING_ATTEMPTS = 3

# The metadata table of published snapshots, and the bucket count for parallel reads of geo data.
SNAPSHOTS_TABLE = "published_snapshots"
NUM_BUCKETS = 1024

_SQL_TYPES = {
    "integer": "INT",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}

# Derby loads faster with table-level locks than with writers contending for pages. The database
# only lives as long as the application, so disk syncs are disabled too.
_DERBY_PROPERTIES = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
    "derby.storage.pageSize": "32768",
    "derby.system.durability": "test",
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
}


def get_credentials(spark: SparkSession) -> dict[str, str]:
    """The session's `spark.treeline.jdbc.user` and `.password`, where they are set."""
    credentials = {
        key: spark.conf.get(f"{JDBC_CONFIG_PREFIX}.{key}", None)
        for key in ("user", "password")
    }
    return {key: value for key, value in credentials.items() if value}


def get_database_url(spark: SparkSession) -> str:
    """The session's `spark.treeline.jdbc.url`.

    Without it, local mode gets a new Derby database inside its own process. Executors
    elsewhere could not reach that, so a cluster has to name a database.
    """
    if url := spark.conf.get(f"{JDBC_CONFIG_PREFIX}.url", None):
        return url
    is_local_mode = spark.sparkContext.master.partition("[")[0] == "local"
    if (
        not is_local_mode
        or (scratch_dir := urlsplit(create_scratch_dir(spark, "derby"))).scheme
        != "file"
    ):
        raise RuntimeError(
            f"set {JDBC_CONFIG_PREFIX}.url to a database that all executors can reach"
        )
    for name, value in _DERBY_PROPERTIES.items():
        spark._jvm.System.setProperty(name, value)
    return f"jdbc:derby:{scratch_dir.path}/results;create=true"


class JdbcResultStore(ResultStore):
    """Result tables in PostgreSQL, Derby or another database with standard SQL quoting.

    Spark's JDBC writer commits per task, so a lost executor can leave duplicate rows or a
    partial snapshot. Rows are therefore published only once their snapshot is registered in
    `published_snapshots`. If a task retry produced duplicates, the snapshot is rewritten.

    The large geo table is created as a view over the published rows of `trees_geo_data_rows`,
    which executors write once, in parallel. Regular tables (the four small ones, and possibly a
    pre-existing geo table) are loaded from a staging table in a single statement.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        """`properties` holds credentials and JDBC options; `connections` limits parallelism."""
        self.spark = spark
        self._url = url
        self._is_derby = url.startswith("jdbc:derby:")
        self._connections = connections
        self._properties = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "numPartitions": str(connections),
            "preferTimestampNTZ": "true",
            **(properties or {}),
        }

    def create(self, table: ResultTable) -> None:
        if not self._kind(SNAPSHOTS_TABLE):
            self._execute(
                f'CREATE TABLE {SNAPSHOTS_TABLE} (table_name VARCHAR(64) NOT NULL, "{TIMESTAMP_COLUMN}" TIMESTAMP '
                f'NOT NULL, "attempt" BIGINT, PRIMARY KEY (table_name, "{TIMESTAMP_COLUMN}"))'
            )
        if self._kind(table.name):
            self._adopt(table)
        elif table == GEO_DATA:
            self._create_view(table)
        else:
            column_defs = ", ".join(
                f'"{f.name}" {self._sql_type(f)}' for f in table.schema()
            )
            self._execute(f"CREATE TABLE {table.name} ({column_defs})")

    def stamps(self, table: ResultTable) -> set[datetime]:
        query = f"SELECT \"{TIMESTAMP_COLUMN}\" FROM {SNAPSHOTS_TABLE} WHERE table_name = '{table.name}'"
        return {
            *map(
                datetime.fromisoformat,
                self._values(query) if self._kind(SNAPSHOTS_TABLE) else (),
            )
        }

    @contextmanager
    def stage(
        self, table: ResultTable, df: DataFrame, timestamps: Collection[datetime]
    ) -> Iterator[Commit]:
        # Defer all work to the commit, so tables are written sequentially within the connection limit.
        yield lambda: sum(
            self._append_snapshot(
                table,
                df.filter(F.col(TIMESTAMP_COLUMN) == timestamp_ntz_literal(ts)),
                ts,
            )
            for ts in sorted(set(timestamps) - self.stamps(table))
        )

    def read(self, table: ResultTable) -> DataFrame:
        if not (table_type := self._kind(table.name)):
            return create_empty_df(self.spark, table.schema())
        source, predicates = table.name, None
        if table_type == "VIEW":
            source = f"({self._published_rows(table)}) published"
            bounds = [
                NUM_BUCKETS * i // self._connections
                for i in range(self._connections + 1)
            ]
            predicates = [
                f'"lot" >= {low} AND "lot" < {high}' for low, high in pairwise(bounds)
            ]
        elif table == GEO_DATA:
            predicates = _build_partition_predicates(
                sorted(self.stamps(table)), self._connections
            )
        df = self.spark.read.jdbc(
            self._url, source, predicates=predicates, properties=self._properties
        )
        return df.select(table.schema().names)

    def _adopt(self, table: ResultTable) -> None:
        """Backfill the snapshot metadata of a table that predates the metadata table."""
        if not self.stamps(table):
            self._execute(
                f"INSERT INTO {SNAPSHOTS_TABLE} SELECT DISTINCT '{table.name}', \"{TIMESTAMP_COLUMN}\", 0 "
                f'FROM {table.name} WHERE "{TIMESTAMP_COLUMN}" IS NOT NULL'
            )

    def _create_view(self, table: ResultTable) -> None:
        # Spark cannot write nulls to a Derby VARCHAR column.
        type_overrides = dict.fromkeys(TEXT_LIMITS, "CLOB") if self._is_derby else {}
        fields = table.schema()[:-1]
        column_defs = ", ".join(
            f'"{f.name}" {type_overrides.get(f.name, self._sql_type(f))}'
            for f in fields
        )
        view_columns = ", ".join(f'"{name}"' for name in table.schema().names)
        self._execute(
            f"CREATE TABLE {table.name}_rows "
            f'({column_defs}, "first_of" INT, "attempt" BIGINT, "lot" INT)',
            f'CREATE INDEX {table.name}_lots ON {table.name}_rows ("attempt", "lot")',
            f"CREATE VIEW {table.name} AS SELECT {view_columns} FROM ({self._published_rows(table)}) p",
        )

    def _published_rows(self, table: ResultTable) -> str:
        columns = (
            f'CAST("{f.name}" AS {self._sql_type(f)}) AS "{f.name}"'
            for f in table.schema()
        )
        return (
            f'SELECT {", ".join(columns)}, "lot" FROM {SNAPSHOTS_TABLE} s '
            f'JOIN {table.name}_rows r ON r."attempt" = s."attempt"'
        )

    def _append_snapshot(
        self, table: ResultTable, df: DataFrame, timestamp: datetime
    ) -> int:
        is_first_row = F.monotonically_increasing_id() % ROWS_PER_TASK == 0
        partition_marker = F.when(is_first_row, F.spark_partition_id()).alias(
            "first_of"
        )
        output_df = df.select(
            *(
                _cast_for_storage(f)
                for f in table.schema()
                if f.name != TIMESTAMP_COLUMN
            ),
            partition_marker,
        )
        write = (
            self._write_in_place
            if self._kind(table.name) == "VIEW"
            else self._stage_and_move
        )
        for _ in range(STAGING_ATTEMPTS):
            if (row_count := write(table, output_df, timestamp)) is not None:
                return row_count
            logger.warning(
                "%s: a task that was run again staged its rows twice", table.name
            )
        raise RuntimeError(f"could not stage each row of {table.name} exactly once")

    def _write_in_place(
        self, table: ResultTable, df: DataFrame, timestamp: datetime
    ) -> int | None:
        attempt = secrets.randbits(63)
        # Bucket consecutive rows together, so reading a bucket range touches only its own pages.
        bucket = F.pmod(
            F.hash(F.shiftright(F.monotonically_increasing_id(), 12)),
            F.lit(NUM_BUCKETS),
        )
        metadata_columns = {"attempt": F.lit(attempt).cast("long"), "lot": bucket}
        self._stage(df.withColumns(metadata_columns), f"{table.name}_rows")
        from_clause = f'{table.name}_rows WHERE "attempt" = {attempt}'
        if (row_count := self._count_if_single(from_clause)) is None:
            self._execute(f"DELETE FROM {from_clause}")
        else:
            self._execute(_build_snapshot_insert(table, timestamp, attempt))
        return row_count

    def _stage_and_move(
        self, table: ResultTable, df: DataFrame, timestamp: datetime
    ) -> int | None:
        columns = ", ".join(f'"{name}"' for name in table.columns)
        with self._staging_table() as staging_table:
            self._stage(df, staging_table)
            if (row_count := self._count_if_single(staging_table)) is not None:
                self._execute(
                    f'INSERT INTO {table.name} ({columns}, "{TIMESTAMP_COLUMN}") '
                    f"SELECT {columns}, {_timestamp_literal(timestamp)} FROM {staging_table}",
                    _build_snapshot_insert(table, timestamp, attempt=0),
                )
        return row_count

    def _count_if_single(self, from_clause: str) -> int | None:
        """Return the row count, or None if a duplicate partition marker shows a task wrote twice."""
        no_duplicates = 'COUNT("first_of") = COUNT(DISTINCT "first_of")'
        counts = self._values(
            f"SELECT COUNT(*) FROM {from_clause} HAVING {no_duplicates}"
        )
        return int(counts[0]) if counts else None

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        df.write.jdbc(self._url, staging_table, "append", self._properties)

    def _sql_type(self, field: StructField) -> str:
        if field.name not in TEXT_LIMITS:
            return _SQL_TYPES[field.dataType.typeName()]
        # Derby measures string length in UTF-16 code units, and a character can take two.
        units_per_char = 2 if self._is_derby else 1
        return f"VARCHAR({TEXT_LIMITS[field.name] * units_per_char})"

    def _kind(self, name: str) -> str | None:
        """Return the table type (`TABLE` or `VIEW`), or None if `name` does not exist."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            identifier = name.upper() if metadata.storesUpperCaseIdentifiers() else name
            result_set = metadata.getTables(
                None, connection.getSchema(), identifier, None
            )
            return result_set.getString("TABLE_TYPE") if result_set.next() else None

    def _values(self, query: str) -> list[str]:
        values = []
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            while result_set.next():
                values.append(result_set.getString(1))
        return values

    def _execute(self, *statements: str) -> None:
        with self._connect() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _staging_table(self) -> Iterator[str]:
        name = f"staging_{uuid4().hex}"
        try:
            yield name
        finally:
            if self._kind(name):
                self._execute(f"DROP TABLE {name}")

    @contextmanager
    def _connect(self) -> Iterator[JavaObject]:
        """Yield a connection that commits on success and rolls back on error."""
        connection = self._open()
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _open(self) -> JavaObject:
        # JDBC jars added with --packages are only visible to the context class loader.
        java = self.spark._jvm.java
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        properties = java.util.Properties()
        properties.putAll(self._properties)
        drivers = java.util.ServiceLoader.load(
            loader.loadClass("java.sql.Driver"), loader
        )
        for driver in drivers.iterator():
            if driver.acceptsURL(self._url):
                return driver.connect(self._url, properties)
        raise RuntimeError("no JDBC jar on the class path accepts the database's URL")


def _build_snapshot_insert(
    table: ResultTable, timestamp: datetime, attempt: int
) -> str:
    return f"INSERT INTO {SNAPSHOTS_TABLE} VALUES ('{table.name}', {_timestamp_literal(timestamp)}, {attempt})"


def _timestamp_literal(timestamp: datetime) -> str:
    return f"CAST('{timestamp.isoformat(sep=' ')}' AS TIMESTAMP)"


def _build_partition_predicates(
    timestamps: list[datetime], num_partitions: int
) -> list[str] | None:
    """Build range predicates from ascending `timestamps`, or return None for a single partition."""
    step = max(1, -(-len(timestamps) // num_partitions))
    lower_bounds = [
        f'"{TIMESTAMP_COLUMN}" >= {_timestamp_literal(ts)}'
        for ts in timestamps[step::step]
    ]
    if not lower_bounds:
        return None
    inner_ranges = (f"{low} AND NOT {high}" for low, high in pairwise(lower_bounds))
    return [
        f'"{TIMESTAMP_COLUMN}" IS NULL OR NOT {lower_bounds[0]}',
        *inner_ranges,
        lower_bounds[-1],
    ]


def _cast_for_storage(field: StructField) -> Column:
    """Cast a column to its storage type, nulling NaN and infinities, which some databases reject."""
    if field.dataType == DoubleType():
        return F.when(is_finite(field.name), F.col(field.name)).alias(field.name)
    return F.col(field.name).cast(field.dataType)
