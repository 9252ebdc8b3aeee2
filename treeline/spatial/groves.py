"""Groves and street rows, computed as connected components of nearby trees."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.geo import (
    EARTH_RADIUS_M,
    to_cartesian,
    chord_length_m,
    distance_to,
    has_valid_coordinates,
)
from treeline.functions.values import is_remarkable
from treeline.operators.combine import null_safe_join
from treeline.operators.components import connected_components
from treeline.operators.neighbours import (
    DENSE_BOX_THRESHOLD,
    DenseBoxStrategy,
    NeighbourSearch,
    with_target_prefix,
)
from treeline.sources.datasets import load_register
from treeline.sources.scratch import materialize

LINK_DISTANCE_M = 10.0


@dataclass(frozen=True)
class _SkipRedundantLinks(DenseBoxStrategy):
    """Skip further comparisons between two grid cells once an edge between them is confirmed."""

    distance: float

    kept_apart = ("target_patch",)

    def measures(self) -> list[Column]:
        return [F.min(F.struct("target_lon", "target_lat")).alias("member")]

    def settle(self, candidates: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        edge_cols = ["patch", "target_patch"]
        member = F.col("member")
        candidates = candidates.filter(_is_canonical_direction())
        is_in_range = distance_to(member.target_lon, member.target_lat) <= self.distance
        confirmed_edges = materialize(
            candidates.filter(is_in_range).select(*edge_cols).distinct()
        )
        return [confirmed_edges], candidates.join(
            confirmed_edges, edge_cols, "left_anti"
        )


def groves(
    records: DataFrame,
    distance: float = LINK_DISTANCE_M,
    crowd_size: int = DENSE_BOX_THRESHOLD,
) -> DataFrame:
    """Assign each geolocated record to a grove by transitively linking trees within `distance`.

    Space is divided into grid cells small enough that all trees in a cell are linked. The cells
    are the graph's vertices, so its size depends on the area covered rather than tree density.
    """
    trees = records.filter(has_valid_coordinates()).withColumn(
        "patch", _grid_cell_id(distance)
    )
    points = materialize(trees.select("lon", "lat", "patch").distinct())
    strategy = _SkipRedundantLinks(distance)
    search = NeighbourSearch(
        distance, cell=4 * distance, rule=strategy, crowd_size=crowd_size
    )
    edges = search.pairs(points, with_target_prefix(points)).filter(
        _is_canonical_direction()
    )
    components = connected_components(
        edges.select("patch", "target_patch").toDF("source", "target")
    )

    members = materialize(
        null_safe_join(
            trees, components.toDF("patch", "grove"), ["patch"], "left"
        ).select(
            "record_id",
            is_remarkable().alias("remarkable"),
            F.coalesce("grove", "patch").alias("grove"),
        )
    )
    grove_stats = members.groupBy("grove").agg(
        F.min("record_id").alias("grove_id"),
        F.count("*").alias("grove_trees"),
        F.count_if("remarkable").alias("grove_remarkable"),
    )
    return null_safe_join(members, grove_stats, ["grove"]).drop("remarkable", "grove")


def tree_groves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group geolocated trees into groves and contiguous street rows."""
    return groves(load_register(spark, data_dir))


def _is_canonical_direction() -> Column:
    """Return a predicate that keeps one direction of each edge, as the search finds both."""
    return F.col("patch") < F.col("target_patch")


def _grid_cell_id(distance: float) -> Column:
    """Return the ID of the tree's 3D grid cell, a cube with a diagonal just under `distance`."""
    cell_size = 0.999 * chord_length_m(distance) / math.sqrt(3)
    cells_per_axis = 2 * math.ceil(EARTH_RADIUS_M / cell_size) + 2
    id_type = "long" if cells_per_axis**3 < 2**64 else "decimal(38, 0)"
    position = to_cartesian(F.col("lon"), F.col("lat"))
    x, y, z = (F.floor(coordinate / cell_size).cast(id_type) for coordinate in position)
    return (x * cells_per_axis + y) * cells_per_axis + z
