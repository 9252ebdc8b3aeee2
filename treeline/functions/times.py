"""TIMESTAMP_NTZ arithmetic that does not depend on any machine's time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `F.lit` would shift the value by the local time zone."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a UTC time without a zone, got {value.isoformat()}")
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return timestamp_ntz_literal(EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`, as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of its hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
