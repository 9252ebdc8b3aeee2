"""Reconcile a full register export with the landing table and detect id collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.values import changed_fields, is_non_empty
from treeline.operators.latest import get_latest_per_tree
from treeline.schemas import FLAT_COLUMNS, LANDING_ORDER
from treeline.sources.datasets import load_landed, load_register

_COMPARED = [name for name in FLAT_COLUMNS if name != "idbase"]


def reconcile(landed: DataFrame, register: DataFrame) -> DataFrame:
    """Return trees missing from one source or whose latest rows differ, listing changed fields."""
    state = F.struct(*_COMPARED)
    latest_landed = get_latest_per_tree(landed, LANDING_ORDER).select(
        "idbase", "landed_at", state.alias("ours")
    )
    latest_register = get_latest_per_tree(register, ["record_id"]).select(
        "idbase", "record_id", state.alias("theirs")
    )
    in_both = F.col("ours").isNotNull() & F.col("theirs").isNotNull()
    changes = F.when(in_both, changed_fields(F.col("ours"), F.col("theirs"), _COMPARED))
    status = (
        F.when(F.col("ours").isNull(), "not_landed")
        .when(F.col("theirs").isNull(), "not_in_register")
        .otherwise("differs")
    )
    return (
        latest_landed.join(latest_register, "idbase", "full")
        .withColumns({"status": status, "changed_fields": changes})
        .filter(~F.col("changed_fields").eqNullSafe(""))
        .select("idbase", "status", "changed_fields", "record_id", "landed_at")
    )


def find_id_collisions(register: DataFrame) -> DataFrame:
    """Return ids that appear at more than one site and therefore refer to different trees.

    Any job that deduplicates by id treats them as one tree. `species` counts distinct species
    names: one suggests a renumbered site, while several suggest a mistyped id.
    """
    records_with_site = register.filter(
        is_non_empty("idbase") & is_non_empty("idemplacement")
    )
    entry_counts = records_with_site.groupBy("idbase", "idemplacement", "espece").agg(
        F.count("*").alias("entries"), F.max("record_id").alias("record_id")
    )
    id_stats = entry_counts.groupBy("idbase").agg(
        F.sum("entries").alias("entries"),
        F.count_distinct("idemplacement").alias("sites"),
        F.count_distinct("espece").alias("species"),
        F.max("record_id").alias("last_record_id"),
    )
    return id_stats.filter(F.col("sites") > 1)


def register_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trees that are missing or stale in the landing table, or no longer in the register."""
    return reconcile(load_landed(spark, data_dir), load_register(spark, data_dir))


def shared_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register ids shared by several trees, which deduplication by id would collapse."""
    return find_id_collisions(load_register(spark, data_dir))
