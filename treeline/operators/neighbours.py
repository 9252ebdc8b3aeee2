"""Spatial distance join that finds the targets within a radius of each probe point.

Probes and targets are joined on the cells of a fixed grid, so each probe is compared only with
nearby targets. Dense cells are never expanded directly into pairs. Instead, probes are joined
to the bounding box of the cell's targets, which the caller's `DenseBoxStrategy` may resolve or
prune as a whole. Unresolved boxes are subdivided recursively until they are small enough for
pairwise comparison. Results are never capped or sampled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.functions.geo import to_cartesian, chord_length_m, distance_to
from treeline.operators.combine import null_safe_join, repartition_evenly, union_all
from treeline.sources.scratch import materialize

DENSE_BOX_THRESHOLD = 256

_CELL = "cell"
_BOX = "box"
_AXES = ("x", "y", "z")
_NUM_SPLITS = 4

# Tolerance for rounding errors in the Euclidean distances used for bounding box checks.
# Whether an individual target is in range is always determined by great-circle distance.
_MARGIN_M = 1e-6


def with_target_prefix(points: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Prefix every column name with `target_`, except those in `keep`."""
    return points.toDF(
        *(name if name in keep else f"target_{name}" for name in points.columns)
    )


class DenseBoxStrategy:
    """Strategy for handling boxes with many targets. The default expands every box.

    A probe-box pair is a probe row joined to a box that may contain targets in range. It has the
    box's `kept_apart` columns and `measures`, a lower bound on the distance to its targets in
    `nearest`, and an `in_range` flag that is true if the entire box is within the radius.
    """

    kept_apart: Sequence[str] = ()
    """Extra grouping columns. Targets that differ in any of them never share a box."""

    def measures(self) -> list[Column]:
        """Return the per-box target aggregates that `settle` requires."""
        return []

    def settle(self, box_pairs: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        """Return summary rows for the resolved probe-box pairs, and the unresolved pairs."""
        return [], box_pairs


@dataclass(frozen=True)
class NeighbourSearch:
    """Fixed-radius neighbour search using great-circle distance.

    Attributes:
        radius: Maximum distance in metres, inclusive.
        cell: Grid cell width in metres. Smaller cells produce fewer candidate pairs, but
            replicate each target to more cells.
        same: Additional join keys on which a probe and its targets must match.
        rule: Strategy for handling dense boxes.
        crowd_size: Maximum number of targets in a box for pairwise comparison with a probe.
    """

    radius: float
    cell: float
    same: Sequence[str] = ()
    rule: DenseBoxStrategy = field(default_factory=DenseBoxStrategy)
    crowd_size: int = DENSE_BOX_THRESHOLD

    def pairs(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return in-range probe-target pairs with their `distance`, or the strategy's summary rows.

        Probes must have `lon` and `lat`; targets must be distinct rows with `target_lon` and
        `target_lat`. The two sides must not share column names other than those in `same`.
        """
        probes = self._placed(probes, "")
        targets = self._placed(targets, "target_")
        cell_counts = targets.groupBy(_CELL).count()
        dense_cells = materialize(cell_counts.filter(F.col("count") > self.crowd_size))
        if dense_cells.isEmpty():
            return self._grid_pairs(probes, targets)
        sparse_pairs = self._grid_pairs(
            probes, targets.join(dense_cells, _CELL, "left_anti")
        )
        dense_pairs = self._crowd_pairs(
            probes, targets.join(dense_cells, _CELL, "left_semi")
        )
        return union_all([sparse_pairs, *dense_pairs])

    @property
    def _reach(self) -> float:
        return chord_length_m(self.radius) + _MARGIN_M

    def _placed(self, points: DataFrame, prefix: str) -> DataFrame:
        """Add each point's Cartesian coordinates in metres and its grid cell."""
        coords = to_cartesian(F.col(f"{prefix}lon"), F.col(f"{prefix}lat"))
        with_coords = points.withColumns(
            {prefix + axis: value for axis, value in zip(_AXES, coords)}
        )
        indexes = (F.floor(F.col(prefix + axis) / self.cell) for axis in _AXES)
        return with_coords.withColumn(_CELL, F.xxhash64(*indexes, *self.same))

    def _in_reached_cells(
        self, df: DataFrame, low_prefix: str, high_prefix: str
    ) -> DataFrame:
        """Replicate each point or box to every grid cell within the search radius."""
        index_cols = [f"index_{axis}" for axis in _AXES]
        for axis, index_col in zip(_AXES, index_cols):
            first = F.floor((F.col(low_prefix + axis) - self._reach) / self.cell)
            last = F.floor((F.col(high_prefix + axis) + self._reach) / self.cell)
            df = df.withColumn(index_col, F.explode(F.sequence(first, last)))
        return df.withColumn(_CELL, F.xxhash64(*index_cols, *self.same)).drop(
            *index_cols
        )

    def _grid_pairs(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        replicated_targets = self._in_reached_cells(targets, "target_", "target_")
        return self._in_range(probes.join(replicated_targets, [_CELL, *self.same]))

    def _crowd_pairs(
        self, probes: DataFrame, targets: DataFrame
    ) -> Iterator[DataFrame]:
        members = materialize(
            targets.withColumn(_BOX, F.xxhash64(_CELL, *self.rule.kept_apart))
        )
        boxes = materialize(
            self._in_reached_cells(self._boxes(members), "low_", "high_")
        )
        box_pairs = probes.join(boxes, [_CELL, *self.same])
        members = members.drop(_CELL)
        probe_cols = probes.drop(_CELL).columns
        is_small = F.col("size") <= self.crowd_size
        while True:
            resolved, box_pairs = self.rule.settle(self._bounded(box_pairs))
            yield from resolved
            # Repartition first, because a few probe-box pairs can fan out into many rows.
            box_pairs = materialize(
                repartition_evenly(box_pairs.select(*probe_cols, _BOX, "size"))
            )
            yield self._in_range(
                box_pairs.filter(is_small).join(members, [_BOX, *self.same])
            )
            box_pairs = box_pairs.filter(~is_small).select(
                *probe_cols, F.col(_BOX).alias("parent")
            )
            if box_pairs.isEmpty():
                return
            members = materialize(self._cut(members, box_pairs))
            boxes = materialize(self._boxes(members, "parent"))
            box_pairs = box_pairs.join(boxes, ["parent", *self.same])
            members = members.drop("parent")

    def _in_range(self, candidates: DataFrame) -> DataFrame:
        deltas = [F.col(axis) - F.col(f"target_{axis}") for axis in _AXES]
        return (
            candidates.filter(_euclidean_norm(deltas) <= self._reach)
            .withColumn(
                "distance", distance_to(F.col("target_lon"), F.col("target_lat"))
            )
            .filter(F.col("distance") <= self.radius)
        )

    def _boxes(self, members: DataFrame, *keep: str) -> DataFrame:
        boxes = members.groupBy(_BOX, *keep, *self.same, *self.rule.kept_apart)
        return boxes.agg(
            F.count("*").alias("size"), *_bounding_box_aggs(), *self.rule.measures()
        )

    def _bounded(self, box_pairs: DataFrame) -> DataFrame:
        """Add distance bounds and prune the pairs whose box is outside the search radius."""
        below = [F.col(f"low_{axis}") - F.col(axis) for axis in _AXES]
        above = [F.col(axis) - F.col(f"high_{axis}") for axis in _AXES]
        min_dist = (
            _euclidean_norm(
                [F.greatest(b, a, F.lit(0.0)) for b, a in zip(below, above)]
            )
            - _MARGIN_M
        )
        max_dist = (
            _euclidean_norm([F.least(b, a) for b, a in zip(below, above)]) + _MARGIN_M
        )
        bounds = {
            "nearest": min_dist,
            "in_range": max_dist <= chord_length_m(self.radius),
        }
        return box_pairs.withColumns(bounds).filter(
            F.col("nearest") <= chord_length_m(self.radius)
        )

    def _cut(self, members: DataFrame, box_pairs: DataFrame) -> DataFrame:
        """Assign the members of unresolved boxes to child boxes, recording their `parent`."""
        parent_boxes = box_pairs.select(F.col("parent").alias(_BOX)).distinct()
        bounds = (
            members.groupBy(_BOX).agg(*_bounding_box_aggs()).join(parent_boxes, _BOX)
        )
        extents = (F.col(f"high_{axis}") - F.col(f"low_{axis}") for axis in _AXES)
        width = F.greatest(*extents) / _NUM_SPLITS
        spatial_bucket = F.xxhash64(
            *(
                F.floor((F.col(f"target_{axis}") - F.col(f"low_{axis}")) / width)
                for axis in _AXES
            )
        )
        # Targets with identical coordinates cannot be split spatially, so bucket them by row hash.
        hash_bucket = F.pmod(F.xxhash64(*members.columns), F.lit(_NUM_SPLITS**2))
        bucket = F.when(width > 0, spatial_bucket).otherwise(hash_bucket)
        return (
            null_safe_join(members, bounds, [_BOX])
            .withColumns({"parent": F.col(_BOX), _BOX: F.xxhash64(_BOX, bucket)})
            .select(*members.columns, "parent")
        )


def _bounding_box_aggs() -> list[Column]:
    return [
        agg_fn(f"target_{axis}").alias(f"{name}_{axis}")
        for name, agg_fn in (("low", F.min), ("high", F.max))
        for axis in _AXES
    ]


def _euclidean_norm(components: Sequence[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)
