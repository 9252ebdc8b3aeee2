"""Build a cleaned, deduplicated register from an export, with change and merge logs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.analytics.spelling import spelling_map
from treeline.functions.geo import has_valid_coordinates
from treeline.functions.values import (
    has_plausible_girth,
    has_plausible_height,
    is_blank,
)
from treeline.operators.combine import null_safe_join, union_all
from treeline.operators.components import connected_components
from treeline.schemas import FLAT_COLUMNS, GIRTH, HEIGHT
from treeline.session import run_concurrently
from treeline.sources.datasets import load_register
from treeline.sources.scratch import materialize, create_scratch_dir, scratch_scope
from treeline.sources.tables import save_table
from treeline.spatial.proximity import likely_doubles, propose_districts

_CLEANED_COLUMNS = ("arrondissement", "espece", GIRTH, HEIGHT, "lon", "lat")
_SPECIES_LOCATION_KEY = ["espece", "lon", "lat"]


class CuratedTables(NamedTuple):
    """The three tables that `curate` writes."""

    register: DataFrame
    """Each tree's cleaned record with the lowest `record_id`, and its number of `entries`."""

    changes: DataFrame
    """`record_id`, `field`, `old_value` and `new_value` of each value that cleaning changed."""

    merges: DataFrame
    """The `record_id` of each dropped duplicate and the surviving record it was `merged_into`."""


def clean_records(records: DataFrame) -> DataFrame:
    """Clean each record, preserving the original values in the `before` struct.

    Species names are mapped to their canonical spelling, and missing districts are imputed from
    neighbouring trees. Implausible measurements and invalid coordinates are set to null.
    """
    spellings = spelling_map(records).select("espece", "canonical")
    proposed_districts = propose_districts(records).select(
        "record_id", "proposed_arrondissement"
    )
    imputed_district = F.when(
        is_blank("arrondissement"), F.col("proposed_arrondissement")
    )
    cleaning_exprs = {
        "before": F.struct(*_CLEANED_COLUMNS),
        "arrondissement": imputed_district.otherwise(F.col("arrondissement")),
        "espece": F.col("canonical"),
        GIRTH: F.when(has_plausible_girth(), F.col(GIRTH)),
        HEIGHT: F.when(has_plausible_height(), F.col(HEIGHT)),
        **{
            name: F.when(has_valid_coordinates(), F.col(name))
            for name in ("lon", "lat")
        },
    }
    enriched = null_safe_join(records, spellings, ["espece"], "left").join(
        proposed_districts, "record_id", "left"
    )
    return enriched.withColumns(cleaning_exprs).select(
        "record_id", *FLAT_COLUMNS, "before"
    )


def build_duplicate_edges(records: DataFrame) -> DataFrame:
    """Return edges (`source` and `target` record ids) connecting all exact and likely duplicates.

    Exact duplicates link to their group's lowest `record_id`. So do records with the same species
    and coordinates, if that location has several tree ids or a neighbour with a different id.
    Both cases avoid generating all pairs within a group.
    """
    records_with_id = records.filter(F.col("idbase").isNotNull())
    min_record_id = F.min("record_id").alias("target")
    duplicate_groups = (
        records_with_id.groupBy(*FLAT_COLUMNS)
        .agg(min_record_id, F.count("*").alias("rows"))
        .filter("rows > 1")
    )

    located_records = records_with_id.dropna(subset=_SPECIES_LOCATION_KEY)
    has_multiple_ids = (F.min("idbase") != F.max("idbase")).alias("is_mixed")
    locations = materialize(
        located_records.groupBy(*_SPECIES_LOCATION_KEY).agg(
            min_record_id, F.min("idbase").alias("id"), has_multiple_ids
        )
    )
    location_label = F.expr(
        "if(is_mixed, concat('spot ', target), concat('id ', id))"
    ).alias("idbase")
    proximity_edges = likely_doubles(
        locations.select(
            F.col("target").alias("record_id"), location_label, *_SPECIES_LOCATION_KEY
        )
    )
    proximity_edges = materialize(
        proximity_edges.select("record_id_a", "record_id_b").toDF("source", "target")
    )
    endpoints = proximity_edges.select(
        F.explode(F.array("source", "target")).alias("target")
    )
    linked_locations = locations.filter("is_mixed").unionByName(
        locations.join(endpoints, "target", "left_semi")
    )

    group_members = union_all(
        [
            null_safe_join(records_with_id, duplicate_groups, FLAT_COLUMNS),
            null_safe_join(located_records, linked_locations, _SPECIES_LOCATION_KEY),
        ]
    )
    return proximity_edges.union(group_members.select("record_id", "target"))


@scratch_scope()
def curate(records: DataFrame, path: str) -> CuratedTables:
    """Write the curated register, change log and merge log as new tables under `path`."""
    cleaned = materialize(clean_records(records))
    components = connected_components(materialize(build_duplicate_edges(cleaned))).toDF(
        "record_id", "tree"
    )
    survivors = components.groupBy("tree").agg(
        F.min("record_id").alias("merged_into"), F.count("*").alias("entries")
    )
    merge_mapping = materialize(null_safe_join(components, survivors, ["tree"]))
    register = (
        cleaned.join(merge_mapping, "record_id", "left")
        .filter("merged_into IS NULL OR merged_into = record_id")
        .select(
            "record_id", *FLAT_COLUMNS, F.coalesce("entries", F.lit(1)).alias("entries")
        )
    )
    merges = merge_mapping.filter("merged_into <> record_id").select(
        "record_id", "merged_into"
    )
    *tables, expected_count = run_concurrently(
        records.sparkSession,
        lambda: save_table(register, f"{path}/register"),
        lambda: save_table(_build_change_log(cleaned), f"{path}/changes"),
        lambda: save_table(merges, f"{path}/merges"),
        records.count,
    )
    if (
        entry_count := tables[0].agg(F.zeroifnull(F.sum("entries"))).first()[0]
    ) != expected_count:
        raise RuntimeError(
            f"the clean register accounts for {entry_count} of {expected_count} records"
        )
    return CuratedTables(*tables)


def curate_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the register export into a new table."""
    return curate(
        load_register(spark, data_dir), create_scratch_dir(spark, "curated")
    ).register


def _build_change_log(cleaned: DataFrame) -> DataFrame:
    comparisons = (
        F.struct(
            F.lit(name).alias("field"),
            F.col("before")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in _CLEANED_COLUMNS
    )
    changed_records = cleaned.filter(F.col("before") != F.struct(*_CLEANED_COLUMNS))
    fields = changed_records.select("record_id", F.inline(F.array(*comparisons)))
    return fields.filter("NOT old_value <=> new_value")
