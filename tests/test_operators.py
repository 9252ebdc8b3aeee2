"""Tests comparing the generic operators, run as many small tasks, with plain Python results."""

from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_rows_equal
from tests.rows import make_df
from treeline.operators.combine import null_safe_join
from treeline.operators.components import connected_components
from treeline.operators.intervals import compute_coverage, intervals_to_pages
from treeline.operators.ordered import (
    SLICE,
    slice_evenly,
    with_previous_row,
    with_running_totals,
)
from treeline.session import default_settings

pytestmark = pytest.mark.usefixtures("many_tasks")

INTERVAL_SCHEMA = "first_position bigint, last_position bigint"


@pytest.fixture
def series():
    """Return (key, time, value) rows skewed towards one hot key."""
    rng = Random(1)
    keys = rng.choices(["hot", "cold", "", None], [12, 1, 1, 2], k=300)
    return [(key, time, rng.randrange(-9, 99)) for time, key in enumerate(keys)]


def test_running_totals_span_slices_of_skewed_key(spark, series):
    df = make_df(spark, series, "key string, time bigint, value bigint")
    sliced_df = slice_evenly(df, ["key"], ["time"])
    assert (
        sliced_df.groupBy(SLICE).count().agg(F.max("count")).first()[0]
        < len(series) / 4
    )
    expected = []
    for key, time, value in series:
        preceding = [
            row_value for row_key, _, row_value in series[:time] if row_key == key
        ]
        expected.append(
            (key, time, value, sum(preceding), max(preceding, default=None))
        )
    aggregations = {"sums": {"total": "value"}, "maxima": {"peak": "value"}}
    assert_rows_equal(
        with_running_totals(sliced_df, ["key"], ["time"], **aggregations), expected
    )


def test_finds_previous_row_across_slices(spark, series):
    df = make_df(spark, series, "key string, time bigint, value bigint")
    expected, last_time_by_key = [], {}
    for key, time, _ in series:
        expected.append((time, last_time_by_key.get(key)))
        last_time_by_key[key] = time
    lagged_df = with_previous_row(df, ["key"], ["time"], ["time"])
    assert_rows_equal(lagged_df.select("time", "previous.time"), expected)


def test_null_safe_join_matches_nulls_and_supports_aqe_skew_join(spark, capsys):
    join_key = F.when(F.col("id") % 10 == 0, F.col("id"))
    df = spark.range(0, 40_000, 1, 8).select(
        join_key.alias("key"), F.xxhash64("id").alias("filler")
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    low_aqe_thresholds = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with default_settings(spark, low_aqe_thresholds):
        assert Counter(row["count"] for row in joined_df.collect()) == {
            36_000: 36_000,
            1: 4_000,
        }
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@example(
    spans=[(0, 70_000), (0, 70_000), (70_000, 5), (65_535, 2), (200_000, 1), (9, 0)],
    start=3,
)
@given(
    spans=st.lists(st.tuples(st.integers(-5, 60), st.integers(0, 9)), min_size=3),
    start=st.integers(0, 9),
)
def test_coverage_matches_brute_force_counts(spark, spans, start):
    counts = Counter(
        pos for first, length in spans for pos in range(first, first + length)
    )
    runs = groupby(range(start, max(counts, default=-1) + 1), counts.__getitem__)
    expected = [
        (run[0], run[-1], count) for count, group in runs if (run := list(group))
    ]
    intervals = make_df(
        spark, [(first, first + length - 1) for first, length in spans], INTERVAL_SCHEMA
    )
    assert_rows_equal(compute_coverage(intervals, start), expected)


def test_pages_cover_intervals_exactly_across_blocks(spark):
    intervals = make_df(spark, [(0, 0), (5, 7), (10, 23)], INTERVAL_SCHEMA)
    pages = intervals_to_pages(intervals, limit=3, pages_per_block=2)
    assert_rows_equal(
        pages, [(0, 1), (5, 3), (10, 3), (13, 3), (16, 3), (19, 3), (22, 2)]
    )


def test_connected_components_handles_long_chains_and_hubs_with_small_chunks(spark):
    rng = Random(2)
    chain = list(pairwise(rng.sample(range(600), 600)))
    hub = [(1000, spoke) for spoke in range(1000, 1400)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = [*chain, *hub, *hub, *random_edges, (-1, -1)]
    labels = connected_components(
        make_df(spark, edges, "source bigint, target bigint"), 50
    )
    components = labels.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in components} == brute_force.components(
        edges
    )
    assert sum(len(nodes) for _, nodes in components) == len(
        {node for edge in edges for node in edge}
    )
