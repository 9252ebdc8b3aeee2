"""Track tree replacements and lineages across planting sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.values import is_non_empty
from treeline.operators.combine import null_safe_join
from treeline.operators.components import connected_components
from treeline.operators.latest import first_by, last_by
from treeline.operators.ordered import with_previous_row
from treeline.schemas import LANDING_ORDER
from treeline.sources.datasets import load_landed
from treeline.sources.scratch import materialize

SITE_COLUMN = "idemplacement"


def find_replacements(landed: DataFrame) -> DataFrame:
    """Return trees that first appeared at a site after the previous tree was last seen there."""
    occupancies = materialize(
        landed.filter(is_non_empty(SITE_COLUMN) & is_non_empty("idbase"))
        .groupBy(SITE_COLUMN, "idbase")
        .agg(
            first_by([*LANDING_ORDER, "espece"], LANDING_ORDER).alias("first"),
            last_by(["landed_at", "espece"], LANDING_ORDER).alias("last"),
        )
        .select(SITE_COLUMN, "idbase", "first.*", "last")
    )
    # Most sites have had only one tree, so filter them out before sorting.
    multi_tree_sites = (
        occupancies.groupBy(SITE_COLUMN).count().filter(F.col("count") > 1)
    )
    with_previous = with_previous_row(
        null_safe_join(occupancies, multi_tree_sites, [SITE_COLUMN], "left_semi"),
        [SITE_COLUMN],
        LANDING_ORDER,
        ["idbase", "last"],
    )
    return with_previous.filter(
        F.col("landed_at") > F.col("previous.last.landed_at")
    ).select(
        SITE_COLUMN,
        F.col("previous.idbase").alias("old_idbase"),
        F.col("previous.last.espece").alias("old_espece"),
        F.col("previous.last.landed_at").alias("old_last_seen"),
        F.col("idbase").alias("new_idbase"),
        F.col("espece").alias("new_espece"),
        F.col("landed_at").alias("new_first_seen"),
    )


def compute_lineages(landed: DataFrame) -> DataFrame:
    """Return the id and size of each tree's lineage, its connected component of trees and sites."""
    # Prefixes prevent collisions between tree and site ids. A tree without a site gets a self-loop.
    tree_node = F.concat(F.lit("t"), "idbase")
    site_node = F.when(
        is_non_empty(SITE_COLUMN), F.concat(F.lit("s"), SITE_COLUMN)
    ).otherwise(tree_node)
    edges = landed.filter(is_non_empty("idbase")).select(
        site_node.alias("source"), tree_node.alias("target")
    )
    idbase = F.when(F.col("node").startswith("t"), F.substr(F.col("node"), F.lit(2)))
    nodes = connected_components(edges).select("component", idbase.alias("idbase"))
    component_stats = nodes.groupBy("component").agg(
        F.min("idbase").alias("lineage_id"),
        F.count("idbase").alias("lineage_trees"),
        F.count_if(F.col("idbase").isNull()).alias("lineage_sites"),
    )
    trees = nodes.filter(F.col("idbase").isNotNull())
    return null_safe_join(trees, component_stats, ["component"]).drop("component")


def site_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites where one tree replaced another, with the old and new species."""
    return find_replacements(load_landed(spark, data_dir))


def site_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tree ids into lineages across replacements and renumbered sites."""
    return compute_lineages(load_landed(spark, data_dir))
