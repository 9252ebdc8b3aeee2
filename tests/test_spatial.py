"""Tests that compare the spatial jobs with brute-force pairwise implementations."""

import math
from collections import Counter
from functools import partial
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_rows_equal
from tests.rows import NAN, offset_position, make_register_df, tree
from treeline.session import run_concurrently
from treeline.spatial.groves import groves
from treeline.spatial.map_layers import cluster_points, sample_by_district
from treeline.spatial.proximity import (
    likely_doubles,
    nearest_remarkable,
    propose_districts,
)

# At the lower threshold, most cells count as dense and must be subdivided several times.
DENSE_CELL_THRESHOLDS = (5, 1000)
parametrize_dense_thresholds = pytest.mark.parametrize(
    "crowd_size", DENSE_CELL_THRESHOLDS
)


@pytest.fixture(scope="module")
def records():
    """Records covering a town, a dense cluster, coincident points, the antimeridian and a pole."""
    rng = Random(3)

    def random_points(count, max_offset, **origin):
        random_offset = partial(rng.uniform, -max_offset, max_offset)
        return [
            offset_position(random_offset(), random_offset(), **origin)
            for _ in range(count)
        ]

    points = [
        *random_points(120, 900),
        *random_points(120, 70),
        *random_points(50, 2),
        *random_points(1, 2) * 40,
    ]
    points += [offset_position(2000 + 9.9 * n + 0.2 * (n // 20), 0) for n in range(60)]
    points += random_points(40, 15, lon=180, lat=-10)
    points += [{"lon": rng.uniform(-180, 180), "lat": 90 - n * 1e-5} for n in range(30)]
    invalid_coords = [
        (None, 46.7),
        (3.1, NAN),
        (0.0, 0.0),
        (709501.0, 46.7),
        (3.1, 91.0),
    ]
    points += [{"lon": lon, "lat": lat} for lon, lat in [*invalid_coords, (0.0, 1e-6)]]
    return [
        tree(
            rng.choice([None, "1", "1", str(rng.randrange(300))]),
            arrondissement=rng.choice(["NORD", "NORD", "SUD", "sud", None, "", "  "]),
            espece=rng.choice(["a", "a", "b", None]),
            remarquable=rng.choice(["OUI", "NON", "oui", None]),
            **point,
        )
        for point in rng.sample(points, len(points))
    ]


@pytest.fixture(scope="module")
def found(spark, records):
    """Collected results, keyed by search function and dense-cell threshold."""

    def run_search(search, crowd_size):
        return search(make_register_df(spark, records), crowd_size=crowd_size).collect()

    searches = (nearest_remarkable, likely_doubles, propose_districts, groves)
    cases = list(product(searches, DENSE_CELL_THRESHOLDS))
    return dict(
        zip(
            cases,
            run_concurrently(spark, *(partial(run_search, *case) for case in cases)),
        )
    )


@parametrize_dense_thresholds
def test_nearest_remarkable_trees_match_brute_force(records, found, crowd_size):
    expected = []
    for record_id, neighbours in brute_force.neighbours_within_radius(
        records, 500
    ).items():
        candidates = [
            (distance, n)
            for distance, n in neighbours
            if n != record_id and records[n]["remarquable"] == "OUI"
        ]
        expected.append((record_id, *reversed(min(candidates, default=(None, None)))))
    assert_rows_equal(found[nearest_remarkable, crowd_size], expected)


@parametrize_dense_thresholds
def test_likely_duplicates_match_brute_force(records, found, crowd_size):
    expected = []
    for record_id, neighbours in brute_force.neighbours_within_radius(
        records, 1
    ).items():
        for distance, neighbour_id in neighbours:
            left = records[record_id]
            right = records[neighbour_id]
            required_values = (left["idbase"], right["idbase"], left["espece"])
            is_duplicate = (
                left["idbase"] != right["idbase"] and left["espece"] == right["espece"]
            )
            if (
                record_id < neighbour_id
                and is_duplicate
                and None not in required_values
            ):
                expected.append((record_id, neighbour_id, *required_values, distance))
    assert_rows_equal(found[likely_doubles, crowd_size], expected)


@parametrize_dense_thresholds
def test_proposed_districts_match_brute_force(records, found, crowd_size):
    districts = [(row["arrondissement"] or "").strip() for row in records]
    expected = []
    for record_id, neighbours in brute_force.neighbours_within_radius(
        records, 50
    ).items():
        if not districts[record_id]:
            votes = Counter(districts[n] for _, n in neighbours if districts[n])
            top_district = max(sorted(votes), key=votes.get, default=None)
            expected.append(
                (record_id, top_district, votes[top_district], votes.total())
            )
    assert_rows_equal(found[propose_districts, crowd_size], expected)


@parametrize_dense_thresholds
def test_groves_match_brute_force(records, found, crowd_size):
    adjacency = brute_force.neighbours_within_radius(records, 10)
    expected = []
    for grove in brute_force.components(
        (node, n) for node in adjacency for _, n in adjacency[node]
    ):
        remarkable_count = sum(records[n]["remarquable"] == "OUI" for n in grove)
        expected += [
            (record_id, min(grove), len(grove), remarkable_count) for record_id in grove
        ]
    assert_rows_equal(found[groves, crowd_size], expected)


def test_dense_cell_is_not_expanded_into_all_pairs(spark):
    row_count = 200_000
    dense_df = spark.range(row_count).select(
        F.col("id").alias("record_id"),
        (3.1 + F.rand(1) * 2e-4).alias("lon"),
        (46.7 + F.rand(20) * 2e-4).alias("lat"),
        F.lit("NON").alias("remarquable"),
    )
    assert_rows_equal(
        groves(dense_df).groupBy("grove_id", "grove_trees").count(),
        [(0, row_count, row_count)],
    )


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark):
    rng = Random(4)
    districts = ["NORD"] * 3000 + [None] * 201 + [""] * 7
    records = [
        tree(arrondissement=d, **offset_position(n, rng.random()))
        for n, d in enumerate(districts)
    ]
    register_df = make_register_df(
        spark, [*records, tree(lon=NAN), tree(lon=0.0, lat=0.0)]
    )
    sample = sample_by_district(register_df).collect()
    sample_counts = Counter((row.arrondissement, row.weight) for row in set(sample))
    assert sample_counts == {("NORD", 15.0): 200, (None, 1.005): 200, ("", 1.0): 7}
    ids = sorted(row.record_id for row in sample if row.arrondissement == "NORD")
    assert (
        max(abs(rank / 200 - record_id / 3000) for rank, record_id in enumerate(ids))
        < 0.15
    )
    assert_rows_equal(sample_by_district(register_df.repartition(5, "lat")), sample)
    assert set(sample_by_district(register_df, seed=1).collect()) != set(sample)


def test_clustering_converges_and_assigns_records_to_nearest_centroid(spark, records):
    points = brute_force.located_records(records)
    rows = sorted(cluster_points(make_register_df(spark, records)).collect())
    assert [row.record_id for row in rows] == list(points)

    scale = [
        math.cos(math.radians(np.mean([row["lat"] for row in points.values()]))),
        1,
    ]
    coords = np.array([(row["lon"], row["lat"]) for row in points.values()]) * scale
    centroids = np.array([(row.centre_lon, row.centre_lat) for row in rows]) * scale
    labels = np.array([row.cluster_id for row in rows])
    assert len(set(labels)) >= 40 and set(labels) <= set(range(50))
    squared_distances = ((coords[:, None] - centroids) ** 2).sum(axis=2)
    assert squared_distances.diagonal() == pytest.approx(
        squared_distances.min(axis=1), abs=1e-20
    )
    means = np.array([coords[labels == label].mean(axis=0) for label in labels])
    assert ((coords - means) ** 2).sum() >= 0.99 * squared_distances.diagonal().sum()


@pytest.mark.parametrize("distinct", [1, 3, 50])
def test_clustering_handles_few_distinct_points(spark, distinct):
    records = [tree(**offset_position(n, n % 7)) for n in range(distinct)] + [
        tree(**offset_position(0, 0))
    ] * 500
    rows = cluster_points(make_register_df(spark, records)).collect()
    assert len(rows) == len(records)
    assert len({row.cluster_id for row in rows}) >= min(distinct, 40)
