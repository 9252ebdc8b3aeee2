"""Reports on changes between consecutive published snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.functions.times import seconds_between
from treeline.functions.values import is_remarkable
from treeline.operators.combine import null_safe_join
from treeline.operators.latest import last_by
from treeline.operators.ranking import RANK, most_frequent_first, top_k_per_group
from treeline.reports.snapshots import SNAPSHOT, PastSnapshots, load_published_snapshots
from treeline.reports.standard import TOP_SPECIES, select_geo_points, species_totals
from treeline.schemas import LANDING_ORDER
from treeline.sources.results import GEO_DATA, TIMESTAMP_COLUMN
from treeline.sources.scratch import create_scratch_dir
from treeline.sources.tables import save_table


def compute_district_inventory(snapshots: PastSnapshots) -> DataFrame:
    """Count distinct trees per district and snapshot, with the change from the previous snapshot.

    Each new tree state emits +1 for its district and -1 for the previous state's district. Counts
    are cumulative sums of these deltas, which avoids replicating each tree across snapshots.
    """
    states_df = (
        snapshots.arrivals.filter(F.col("idbase").isNotNull())
        .withColumn("remarkable", is_remarkable().cast("int"))
        .groupBy("idbase", SNAPSHOT)
        .agg(last_by(["arrondissement", "remarkable"], LANDING_ORDER).alias("state"))
    )
    # A tree has at most one state per snapshot, even if it was ingested multiple times.
    previous_state = F.lag("state").over(Window.partitionBy("idbase").orderBy(SNAPSHOT))
    deltas_df = (
        states_df.withColumn("left", previous_state)
        .select(
            SNAPSHOT,
            F.inline(F.array(_state_delta("state", 1), _state_delta("left", -1))),
        )
        .filter(F.col("state").isNotNull())
    )
    net_changes_df = deltas_df.groupBy(SNAPSHOT, "state.arrondissement").agg(
        F.sum("sign").alias("moved"),
        F.sum(F.col("sign") * F.col("state.remarkable")).alias("remarkable_moved"),
    )
    is_new = (F.col("since") == F.col(SNAPSHOT)).cast("int")
    inventory_df = (
        snapshots.carry_forward(net_changes_df.withColumn("since", F.col(SNAPSHOT)))
        .groupBy(SNAPSHOT, "arrondissement")
        .agg(
            F.sum("moved").alias("trees"),
            F.sum("remarkable_moved").alias("remarkable_trees"),
            F.sum(is_new * F.col("moved")).alias("trees_change"),
            F.sum(is_new * F.col("remarkable_moved")).alias("remarkable_change"),
        )
    )
    report_df = snapshots.stamped(
        inventory_df.filter((F.col("trees") > 0) | (F.col("trees_change") != 0))
    )
    return report_df.select(TIMESTAMP_COLUMN, *inventory_df.drop(SNAPSHOT).columns)


def compute_rank_changes(snapshots: PastSnapshots, k: int = TOP_SPECIES) -> DataFrame:
    """Compare ranks between consecutive snapshots for species in the top `k` of either."""
    totals_df = species_totals(snapshots.numbered_summary(["espece"]), [SNAPSHOT])
    top_k_df = top_k_per_group(
        totals_df, [SNAPSHOT], most_frequent_first("count", "espece"), k
    )
    ranks_df = (
        top_k_df.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy((F.col(SNAPSHOT) + F.col("age")).alias(SNAPSHOT), "espece")
        .agg(
            F.max(F.when(F.col("age") == 0, F.col(RANK))).alias("species_rank"),
            F.max(F.when(F.col("age") == 1, F.col(RANK))).alias("previous_rank"),
        )
    )
    current_rank = F.col("species_rank")
    previous_rank = F.col("previous_rank")
    movement = (
        F.when(previous_rank.isNull(), "entered")
        .when(current_rank.isNull(), "left")
        .when(current_rank < previous_rank, "up")
        .when(current_rank > previous_rank, "down")
        .otherwise("same")
    )
    return snapshots.stamped(
        null_safe_join(totals_df, ranks_df, [SNAPSHOT, "espece"])
    ).select(
        TIMESTAMP_COLUMN,
        "espece",
        "count",
        current_rank,
        previous_rank,
        movement.alias("movement"),
    )


def compute_point_additions(snapshots: PastSnapshots) -> DataFrame:
    """Count the rows added per distinct geo point in each snapshot.

    The landing table is append-only, so summing `added` up to a timestamp rebuilds that snapshot.
    """
    points_df = snapshots.stamped(select_geo_points(snapshots.arrivals, [SNAPSHOT]))
    return points_df.groupBy(TIMESTAMP_COLUMN, *GEO_DATA.columns).agg(
        F.count("*").alias("added")
    )


def compute_publish_latency(snapshots: PastSnapshots) -> DataFrame:
    """Count the rows first published in each snapshot and compute their latency since landing."""
    batches_df = snapshots.stamped(
        snapshots.arrivals.groupBy(SNAPSHOT, "landed_at").count()
    )
    latency_hours = (
        seconds_between(F.col("landed_at"), F.col(TIMESTAMP_COLUMN)).cast("double")
        / 3600
    )
    return batches_df.groupBy(TIMESTAMP_COLUMN).agg(
        F.count("*").alias("new_batches"),
        F.sum("count").alias("new_rows"),
        (F.sum(latency_hours * F.col("count")) / F.sum("count")).alias(
            "avg_wait_hours"
        ),
        F.max(latency_hours).alias("max_wait_hours"),
    )


def district_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated tree count per district as of each snapshot, and its change."""
    return compute_district_inventory(load_published_snapshots(spark, data_dir))


def species_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries, exits and rank changes in the top 50 species between consecutive snapshots."""
    return compute_rank_changes(load_published_snapshots(spark, data_dir))


def geo_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the geo history by storing per-snapshot additions instead of full snapshots."""
    additions_df = compute_point_additions(load_published_snapshots(spark, data_dir))
    return save_table(
        additions_df, f"{create_scratch_dir(spark, 'history')}/point_additions"
    )


def publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from landing to first publication on the dashboards, per snapshot."""
    return compute_publish_latency(load_published_snapshots(spark, data_dir))


def _state_delta(state_col: str, sign: int) -> Column:
    return F.struct(F.col(state_col).alias("state"), F.lit(sign).alias("sign"))
