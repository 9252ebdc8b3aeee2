"""Assertions for comparing Spark results with expected rows, ignoring row order."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BLOB": "binary",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets. Floats use a tolerance, and NaN equals NaN."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_equal, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same schema and rows as `sql` run in DuckDB.

    A string `payload` column is compared as JSON.
    """
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        results = df.collect(), relation.fetchall()
    if ("payload", "string") in df.dtypes:
        idx = df.columns.index("payload")
        results = (
            [(*r[:idx], _canonical_json(r[idx]), *r[idx + 1 :]) for r in rows]
            for rows in results
        )
    try:
        assert_rows_equal(*results)
    except AssertionError as error:
        error.add_note(f"Spark's row comes first; the tables are in {data_dir}")
        raise


def _canonical_json(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(bytes(v) if isinstance(v, bytearray) else v)
        for v in row
        if type(v) is not float
    ]
    return non_float_key, [
        f"{value + 0.0:.11e}" if type(value) is float else "" for value in row
    ]


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-10, abs_tol=1e-10)
    return value == other
