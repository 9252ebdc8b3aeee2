"""Forward as-of join: match each row to the first listed timestamp at or after its own."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.functions.times import timestamp_ntz_literal
from treeline.sources.tables import create_df_from_columns

_MICROSECOND = timedelta(microseconds=1)


def with_next_timestamp_index(
    df: DataFrame, time_col: str, timestamps: Sequence[datetime], output_col: str
) -> DataFrame:
    """Add the index of the first of the ascending `timestamps` at or after each row's `time_col`.

    Rows after the last timestamp are dropped. The time range is split into as many bins as there
    are timestamps, and the interval ending at each timestamp is assigned to every bin it overlaps.
    This turns the range join into an equi-join on the bin, with about two entries per timestamp.
    """
    if not timestamps:
        return df.filter("false").withColumn(output_col, F.lit(0))
    offsets_us = [(ts - timestamps[0]) // _MICROSECOND for ts in timestamps]
    bin_width = offsets_us[-1] // len(offsets_us) + 1
    entries = [
        (time_bin, start, end, index)
        for index, (start, end) in enumerate(zip([-1, *offsets_us], offsets_us))
        for time_bin in range((start + 1) // bin_width, end // bin_width + 1)
    ]
    intervals = create_df_from_columns(
        df.sparkSession,
        f"time_bin long, after long, until long, {output_col} int",
        **dict(zip(["time_bin", "after", "until", output_col], zip(*entries))),
    )
    elapsed = F.greatest(
        time_col, timestamp_ntz_literal(timestamps[0])
    ) - timestamp_ntz_literal(timestamps[0])
    elapsed_us = F.call_function("div", elapsed, F.expr("INTERVAL 1 MICROSECOND"))
    in_interval = F.expr(
        f"elapsed div {bin_width} = time_bin AND elapsed > after AND elapsed <= until"
    )
    filtered = df.filter(
        F.col(time_col) <= timestamp_ntz_literal(timestamps[-1])
    ).withColumn("elapsed", elapsed_us)
    return filtered.join(intervals, in_interval).select(*df.columns, output_col)
