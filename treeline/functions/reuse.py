"""Helpers for evaluating an expensive expression, such as a parse, only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is computed once per row.

    With a plain `withColumn`, Spark would inline the expression into every downstream filter
    that uses it. A generator blocks that predicate pushdown.
    """
    return df.withColumn(name, F.explode(F.array(value)))
