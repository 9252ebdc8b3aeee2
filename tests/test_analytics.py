"""Tests comparing sigma clipping, sketch estimates and size corrections with exact results."""

import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from tests import brute_force
from tests.compare import assert_rows_equal
from tests.rows import (
    INF,
    NAN,
    START,
    make_landed_df,
    make_register_df,
    tree,
    make_trees_df,
)
from treeline.analytics.clipping import compute_clipped_statistics
from treeline.analytics.repairs import propose_size_corrections
from treeline.analytics.sketches import (
    PROFILED_COLUMNS,
    estimate_distinct_trees,
    estimate_frequent_values,
    estimate_height_quantiles,
    build_monthly_tree_sketches,
)

INVALID_HEIGHTS = [None, NAN, INF, 0.0, -4.0]


def make_trees_with_heights(heights_by_species):
    return [
        tree(espece=species, hauteurenm=height)
        for species, values in heights_by_species.items()
        for height in [*values, *INVALID_HEIGHTS]
    ]


def test_clipped_statistics_match_iterative_sigma_clipping(spark):
    rng = Random(5)
    heights = {
        "equal": [0.1] * 7,
        "on the limit": [10.0] * 17 + [7.0, 13.0],
        "ladder": [float(rng.randrange(5, 20)) for _ in range(60)]
        + [4.0**n for n in range(12)],
        None: [rng.lognormvariate(2, 0.8) for _ in range(2000)],
        "in one bin": [10 + rng.paretovariate(2) * 1e-5 for _ in range(100)],
        "": [3.0, 4.0, 5.0, 6.0, 7.0, 1e150],
    }
    expected = []
    for species, values in heights.items():
        inliers, iterations = brute_force.sigma_clip(values)
        counts = (len(inliers), len(values) - len(inliers), iterations)
        expected.append(
            (species, statistics.mean(inliers), max(inliers), min(inliers), *counts)
        )
    records_df = make_register_df(
        spark, make_trees_with_heights({**heights, "too few": [1.0] * 5})
    )
    assert_rows_equal(compute_clipped_statistics(records_df), expected)


def test_distinct_count_estimates_are_accurate_and_ignore_duplicates(spark, many_tasks):
    rng = Random(6)
    trees = [
        tree("", arrondissement="", day=0),
        tree(None, arrondissement="no ids", day=0),
    ]
    for district in rng.choices(["NORD", None], [50, 1], k=20_000):
        tree_id = max(rng.randrange(-5000, 9000), 0)
        day = rng.choice([0, 18, 19, 90])
        trees.append(tree(str(tree_id), arrondissement=district, day=day))
    ids_by_group = defaultdict(list)
    for row in trees:
        if row["idbase"] is not None:
            month = (START + timedelta(days=row["day"])).date().replace(day=1)
            ids_by_group[row["arrondissement"], month].append(row["idbase"])

    landed_df = make_landed_df(spark, trees)
    estimates = estimate_distinct_trees(
        build_monthly_tree_sketches(landed_df)
    ).collect()
    assert_rows_equal(
        (row[:3] for row in estimates),
        [(*key, len(ids)) for key, ids in ids_by_group.items()],
    )
    for district, month, _, monthly_estimate, cumulative_estimate in estimates:
        ids_to_date = (
            ids
            for key, ids in ids_by_group.items()
            if key[0] == district and key[1] <= month
        )
        assert monthly_estimate == pytest.approx(
            len(set(ids_by_group[district, month])), rel=0.03
        )
        assert cumulative_estimate == pytest.approx(
            len(set().union(*ids_to_date)), rel=0.03
        )
    duplicated_df = landed_df.union(landed_df).repartition(3)
    recomputed_df = estimate_distinct_trees(
        build_monthly_tree_sketches(duplicated_df)
    ).drop("landed_rows")
    assert_rows_equal(recomputed_df, ((*row[:2], *row[3:]) for row in estimates))


def test_quantile_estimates_are_observed_heights_within_rank_tolerance(
    spark, many_tasks
):
    rng = Random(7)
    heights = {
        None: sorted(rng.lognormvariate(2, 1) for _ in range(20_000)),
        "ties": [3.0] * 900 + [4.0] * 95 + [1200.0] * 5,
        "six": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
    }
    trees_df = make_trees_df(
        spark, make_trees_with_heights({**heights, "too few": [1.0] * 5})
    )
    rows = estimate_height_quantiles(trees_df).collect()
    assert {row.espece: row.measured for row in rows} == {
        k: len(v) for k, v in heights.items()
    }
    for species, n, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lower_rank = bisect_left(heights[species], estimate)
            upper_rank = bisect_right(heights[species], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (q + 0.002) * n + 1 and upper_rank >= (q - 0.002) * n - 1
            )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, many_tasks
):
    rng = Random(8)
    repeated_values = ["hot"] * 12_000 + [None] * 3000 + [""] * 200 + ["rare"] * 159
    values = repeated_values + [str(n) for n in range(40_000 - len(repeated_values))]
    columns = [rng.sample(values, len(values)) for _ in PROFILED_COLUMNS[1:]]
    trees_df = make_trees_df(
        spark, (dict(zip(PROFILED_COLUMNS, row)) for row in zip(values, *columns))
    )
    estimates = {
        row[:2]: row.estimated_rows
        for row in estimate_frequent_values(trees_df).collect()
    }
    exact_counts = {
        (name, value): values.count(value)
        for name in PROFILED_COLUMNS
        for value in ("hot", "")
    }
    assert estimates == pytest.approx(exact_counts, abs=20)


def test_size_corrections_fix_swapped_fields_and_wrong_units(spark):
    rng = Random(9)
    girths = [float(rng.randrange(60, 300)) for _ in range(300)]
    true_sizes = [
        (girth, float(round(girth**0.5 * rng.uniform(0.9, 1.1)))) for girth in girths
    ]
    entry_errors = {
        "swapped": lambda girth, height: (height, girth),
        "height_in_cm": lambda girth, height: (girth, height * 100),
        "girth_in_mm": lambda girth, height: (girth * 10, height),
    }
    entered_sizes = [
        inject_error(*sizes)
        for inject_error, sizes in zip(entry_errors.values(), true_sizes)
    ] + true_sizes[3:]
    entered_sizes += [(100.0, height) for height in [*INVALID_HEIGHTS, 1e6]]
    records = [
        tree(circonferenceencm=girth, hauteurenm=height)
        for girth, height in entered_sizes
    ]
    corrections_df = propose_size_corrections(make_register_df(spark, records))
    expected = [
        (record_id, error_type, *true_sizes[record_id])
        for record_id, error_type in enumerate(entry_errors)
    ]
    assert_rows_equal(
        corrections_df.drop("espece", "circonferenceencm", "hauteurenm"), expected
    )
