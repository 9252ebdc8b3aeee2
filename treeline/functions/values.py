"""Validation predicates and thresholds for the fields of a tree record."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from treeline.schemas import GIRTH, HEIGHT

# The two valid values of the `remarquable` flag. Any other spelling matches neither.
REMARKABLE = "OUI"
ORDINARY = "NON"

MAX_HEIGHT_M = 100.0
MAX_GIRTH_CM = 2000.0

# Statistics are only reported for groups with more values than this.
SMALL_GROUP_THRESHOLD = 5


def is_remarkable() -> Column:
    """Check whether a tree is flagged as remarkable. Never returns null."""
    return F.col("remarquable").eqNullSafe(REMARKABLE)


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty. Never returns null."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def is_blank(col_name: str) -> Column:
    """Check whether a string column is null, empty or only spaces."""
    return F.col(col_name).isNull() | (F.trim(col_name) == "")


def is_finite(col_name: str) -> Column:
    """Check whether a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(col_name) < float("inf")


def is_measured(col_name: str) -> Column:
    """Check whether a size is finite and positive. The register uses 0 for "unknown"."""
    return (F.col(col_name) > 0) & is_finite(col_name)


def has_plausible_height() -> Column:
    """Check whether the height is positive and at most `MAX_HEIGHT_M`."""
    return (F.col(HEIGHT) > 0) & (F.col(HEIGHT) <= MAX_HEIGHT_M)


def has_plausible_girth() -> Column:
    """Check whether the girth is positive and at most `MAX_GIRTH_CM`."""
    return (F.col(GIRTH) > 0) & (F.col(GIRTH) <= MAX_GIRTH_CM)


def changed_fields(before: Column, after: Column, field_names: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs (null-safe)."""
    changed = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in field_names
    )
    return F.concat_ws(",", *changed)
