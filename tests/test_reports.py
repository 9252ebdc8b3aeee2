"""Tests for report ordering, limits and query plans, which unordered row comparisons miss."""

import math
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.rows import NAN, START, make_landed_df, tree, make_trees_df
from treeline.catalog import QUERIES
from treeline.reports.dashboards import PANELS, rebuild_and_serve
from treeline.reports.incremental import IncrementalSummary
from treeline.reports.snapshots import PastSnapshots, SingleSnapshot
from treeline.reports.standard import (
    district_totals,
    height_statistics,
    leading_species,
    species_height_stats,
)
from treeline.reports.summary import summarise
from treeline.sources.results import (
    BY_DISTRICT,
    GEO_DATA,
    RESULT_TABLES,
    ParquetResultStore,
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def test_top_k_breaks_ties_by_ascending_code_point_with_nulls_last(spark):
    names = ["z", "z", None, "🌳", "\uffee", "a", "B"]
    summary = summarise(make_trees_df(spark, (tree(espece=name) for name in names)))
    top_species = leading_species(summary, k=4).collect()
    assert [row.espece for row in top_species] == ["z", "B", "a", "\uffee"]
    assert leading_species(summary, k=6).collect()[-1].espece is None


def test_height_statistics_require_more_than_five_non_null_heights(spark):
    heights = {
        "five": [1.0] * 5 + [None],
        "six": [0.0, -3.0, 9.0] * 2,
        None: [2.0] * 5 + [NAN],
    }
    trees = [
        tree(espece=name, hauteurenm=h)
        for name, values in heights.items()
        for h in values
    ]
    report = height_statistics(summarise(make_trees_df(spark, trees)))
    assert_rows_equal(report, [("six", 2.0, 9.0, -3.0, 6), (None, NAN, NAN, 2.0, 6)])


def test_species_are_sorted_by_average_height_descending(spark, sample_dir):
    means = [
        row.avg_height for row in species_height_stats(spark, sample_dir).collect()
    ]
    sort_keys = [math.inf if math.isnan(mean) else mean for mean in means]
    assert sort_keys == sorted(sort_keys, reverse=True)


@pytest.mark.parametrize("name", PANELS)
def test_panel_rows_are_sorted(spark, odd_dir, name):
    rows = rebuild_and_serve(spark, odd_dir, PANELS[name]).collect()
    sort_keys = [-row["count"] if name == "species" else row.timestamp for row in rows]
    assert len(set(sort_keys)) > 1
    assert sort_keys == sorted(sort_keys)


def test_large_snapshot_is_sorted_across_multiple_partitions(
    spark, tmp_path, many_tasks
):
    store = ParquetResultStore(spark, str(tmp_path))
    trees = make_trees_df(spark, [tree()] * 400).repartition(8)
    store.append(GEO_DATA, SingleSnapshot(trees, START).points(), [START])
    partition_ids = PANELS["locations"].read(store).select(F.spark_partition_id())
    assert len(set(partition_ids.collect())) > 1


@pytest.mark.parametrize("table", RESULT_TABLES, ids=lambda table: table.name)
def test_backfilled_snapshots_match_point_in_time_snapshots(spark, table):
    trees = [
        tree(espece="ab"[n % 2], hauteurenm=float(n), day=n % 5) for n in range(60)
    ]
    timestamps = {day: START + timedelta(days=day) for day in (-1, 0, 2.5, 3)}
    expected = []
    for day, timestamp in timestamps.items():
        as_of_df = make_trees_df(spark, (row for row in trees if row["day"] <= day))
        expected += SingleSnapshot(as_of_df, timestamp).report(table).collect()
    assert_rows_equal(
        PastSnapshots(make_landed_df(spark, trees), timestamps.values()).report(table),
        expected,
    )


def test_large_backfill_does_not_inline_timestamps_in_plan(spark, capsys):
    timestamps = [START + timedelta(minutes=n) for n in range(10_081)]
    landed_df = make_landed_df(spark, [tree(day=day) for day in (-1, 3, 3.0001, 7, 8)])
    report = PastSnapshots(landed_df, timestamps).report(BY_DISTRICT)
    report.explain("formatted")
    assert capsys.readouterr().out.count("2025-01-") < 50
    totals = [1] * 4320 + [2] + [3] * 5759 + [4]
    assert_rows_equal(
        report,
        [
            ("NORD", total, timestamp)
            for total, timestamp in zip(totals, timestamps, strict=True)
        ],
    )


def test_merges_newly_landed_rows_in_open_quarter(spark, tmp_path):
    summary_table = IncrementalSummary(spark, str(tmp_path))
    for days in ([0], [0, 1], [0, 1]):
        summary_table.merge_by_quarter(
            make_landed_df(spark, [tree(day=day) for day in days])
        )
    assert_rows_equal(district_totals(summary_table.summary()), [("NORD", 2)])


def test_incremental_merge_is_idempotent(spark, tmp_path):
    summary_table = IncrementalSummary(spark, str(tmp_path))
    first_batch = make_landed_df(spark, [tree(hauteurenm=2.0), tree(hauteurenm=None)])
    summary_table.merge(first_batch, "first")
    summary_table.merge(
        make_landed_df(spark, [tree(hauteurenm=5.0), tree(arrondissement=None)]),
        "second",
    )
    summary_table.merge(first_batch, "first")
    assert_rows_equal(
        district_totals(summary_table.summary()), [("NORD", 3), (None, 1)]
    )
    assert_rows_equal(
        summary_table.read().select("avg_height", "min_height"),
        [(3.5, 2.0), (12.0, 12.0)],
    )


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("district_counts", "arrondissement", 1),
        ("remarkable_by_district", "arrondissement remarquable", 1),
        ("top_species", "espece", 1),
        ("species_height_stats", "espece hauteurenm", 2),
        ("geo_points", "arrondissement espece hauteurenm remarquable lon lat", 0),
    ],
)
def test_report_prunes_columns_and_avoids_extra_shuffles(
    plan_of, name, columns, shuffles
):
    plan = plan_of(name)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles
    assert "Python" not in plan


def test_coordinate_filter_is_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [IsNotNull(lat), IsNotNull(lon)]" in plan_of("geo_points")


def test_sample_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 200, Partial", plan_of("map_point_sample"))
