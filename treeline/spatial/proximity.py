"""Proximity queries over the geolocated records in the tree register."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.functions.geo import distance_to, has_valid_coordinates
from treeline.functions.values import is_blank, is_remarkable
from treeline.operators.combine import union_all
from treeline.operators.neighbours import (
    DENSE_BOX_THRESHOLD,
    DenseBoxStrategy,
    NeighbourSearch,
    with_target_prefix,
)
from treeline.operators.ranking import top_k_per_group
from treeline.sources.datasets import load_register
from treeline.sources.scratch import materialize

WALKING_DISTANCE_M = 500.0
DUPLICATE_DISTANCE_M = 1.0
NEIGHBOURHOOD_RADIUS_M = 50.0

_PROBE_COLUMNS = ("record_id", "lon", "lat")
_NARROW_SEARCH_FRACTION = 0.25


class _PruneDistantBoxes(DenseBoxStrategy):
    """Prune boxes whose minimum distance from the probe exceeds that of a known target."""

    def measures(self) -> list[Column]:
        # Keep two targets per box, since one of them may be the probe itself.
        target = F.struct("target_record_id", "target_lon", "target_lat")
        return [F.min(target).alias("first"), F.max(target).alias("last")]

    def settle(self, candidates: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        def distance_excluding_self(target: Column) -> Column:
            is_other_record = target.target_record_id != F.col("record_id")
            return F.when(
                is_other_record, distance_to(target.target_lon, target.target_lat)
            )

        distances = distance_excluding_self(F.col("first")), distance_excluding_self(
            F.col("last")
        )
        upper_bound = F.min(F.least("bound", *distances)).over(
            Window.partitionBy("record_id")
        )
        is_within_bound = F.col("nearest") <= F.col("bound")
        return [], candidates.filter(is_within_bound).withColumn(
            "bound", upper_bound
        ).filter(is_within_bound)


class _PruneLowerIdBoxes(DenseBoxStrategy):
    """Prune boxes with no `idbase` greater than the probe's, as they cannot contain a match."""

    def measures(self) -> list[Column]:
        return [F.max("target_idbase").alias("highest_id")]

    def settle(self, candidates: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        return [], candidates.filter(F.col("highest_id") > F.col("idbase"))


class _CountContainedBoxes(DenseBoxStrategy):
    """Use pre-aggregated counts for boxes that lie entirely within the search radius."""

    kept_apart = ("target_arrondissement",)

    def measures(self) -> list[Column]:
        return [F.sum("target_count").alias("target_count")]

    def settle(self, candidates: DataFrame) -> tuple[list[DataFrame], DataFrame]:
        return [candidates.filter("in_range")], candidates.filter(~F.col("in_range"))


def nearest_remarkable(
    records: DataFrame,
    radius: float = WALKING_DISTANCE_M,
    crowd_size: int = DENSE_BOX_THRESHOLD,
) -> DataFrame:
    """Find each geolocated record's nearest other remarkable tree within `radius`, if any.

    Most records have a match nearby, so a narrow search runs first and only unmatched records
    go through the much more expensive full-radius search.
    """
    geolocated_df = records.filter(has_valid_coordinates())
    # Ties go to the lowest ID. Keep two per location because a record cannot match itself.
    candidates = top_k_per_group(
        geolocated_df.filter(is_remarkable()), ["lon", "lat"], ["record_id"], 2
    )
    targets = materialize(with_target_prefix(candidates.select(*_PROBE_COLUMNS)))
    narrow_results = materialize(
        _find_nearest(
            geolocated_df, targets, radius * _NARROW_SEARCH_FRACTION, crowd_size
        )
    )
    has_match = F.col("nearest_record_id").isNotNull()
    wide_results = _find_nearest(
        narrow_results.filter(~has_match), targets, radius, crowd_size
    )
    return narrow_results.filter(has_match).unionByName(wide_results).drop("lon", "lat")


def likely_doubles(
    records: DataFrame,
    radius: float = DUPLICATE_DISTANCE_M,
    crowd_size: int = DENSE_BOX_THRESHOLD,
) -> DataFrame:
    """Find likely duplicates: same-species pairs within `radius` with different `idbase` values.

    Entries are deduplicated before the search, and matches are joined back to their records.
    """
    entry_cols = ["idbase", "espece", "lon", "lat"]
    has_id_and_species = F.col("idbase").isNotNull() & F.col("espece").isNotNull()
    candidates = records.filter(has_valid_coordinates() & has_id_and_species).select(
        "record_id", *entry_cols
    )
    entries = materialize(candidates.select(*entry_cols).distinct())
    search = NeighbourSearch(
        radius, 16 * radius, ["espece"], _PruneLowerIdBoxes(), crowd_size
    )
    nearby_pairs = search.pairs(entries, with_target_prefix(entries, keep=["espece"]))
    duplicates = nearby_pairs.filter(F.col("idbase") < F.col("target_idbase"))

    targets = with_target_prefix(candidates, keep=["espece"])
    pairs = duplicates.join(candidates, entry_cols).join(targets, targets.columns[1:])
    probe, target = (
        F.struct(
            F.col(f"{prefix}record_id").alias("record_id"),
            F.col(f"{prefix}idbase").alias("id"),
        )
        for prefix in ("", "target_")
    )
    first = F.least(probe, target)
    second = F.greatest(probe, target)
    return pairs.select(
        first.record_id.alias("record_id_a"),
        second.record_id.alias("record_id_b"),
        first.id.alias("idbase_a"),
        second.id.alias("idbase_b"),
        "espece",
        F.col("distance").alias("distance_m"),
    )


def propose_districts(
    records: DataFrame,
    radius: float = NEIGHBOURHOOD_RADIUS_M,
    crowd_size: int = DENSE_BOX_THRESHOLD,
) -> DataFrame:
    """Propose the most frequent district within `radius` for geolocated records missing one."""
    geolocated_df = records.filter(has_valid_coordinates())
    probes = geolocated_df.filter(is_blank("arrondissement")).select(*_PROBE_COLUMNS)
    grouped_targets = geolocated_df.filter(~is_blank("arrondissement")).groupBy(
        "lon", "lat", "arrondissement"
    )
    search = NeighbourSearch(
        radius, 3 * radius, rule=_CountContainedBoxes(), crowd_size=crowd_size
    )
    vote_counts = (
        search.pairs(probes, with_target_prefix(grouped_targets.count()))
        .groupBy("record_id", F.col("target_arrondissement").alias("district"))
        .agg(F.sum("target_count").alias("votes"))
    )
    top_candidate = F.min(
        F.when(F.col("votes") > 0, F.struct(-F.col("votes"), "district"))
    )
    return (
        union_all([vote_counts, probes.select("record_id")])
        .groupBy("record_id")
        .agg(
            top_candidate.district.alias("proposed_arrondissement"),
            F.zeroifnull(F.max("votes")).alias("votes"),
            F.zeroifnull(F.sum("votes")).alias("neighbours"),
        )
    )


def nearest_remarkable_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest remarkable tree within walking distance of each geolocated tree."""
    return nearest_remarkable(load_register(spark, data_dir))


def double_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: same species and location, but different IDs."""
    return likely_doubles(load_register(spark, data_dir))


def fill_missing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a district for geolocated trees that lack one, based on their neighbours."""
    return propose_districts(load_register(spark, data_dir))


def _find_nearest(
    records: DataFrame, targets: DataFrame, radius: float, crowd_size: int
) -> DataFrame:
    probes = records.select(*_PROBE_COLUMNS)
    search = NeighbourSearch(
        radius, cell=radius, rule=_PruneDistantBoxes(), crowd_size=crowd_size
    )
    candidates = (
        search.pairs(probes.withColumn("bound", F.lit(radius)), targets)
        .filter(F.col("record_id") != F.col("target_record_id"))
        .filter(F.col("distance") <= F.col("bound"))
        .select(
            *_PROBE_COLUMNS, F.struct("distance", "target_record_id").alias("offer")
        )
    )
    nearest = F.min("offer")
    return (
        union_all([candidates, probes])
        .groupBy(*_PROBE_COLUMNS)
        .agg(
            nearest.target_record_id.alias("nearest_record_id"),
            nearest.distance.alias("distance_m"),
        )
    )
