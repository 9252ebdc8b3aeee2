"""Streaming reports updated incrementally from the message log."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.operators.combine import union_all
from treeline.operators.latest import get_latest_per_tree
from treeline.operators.pruning import near_values
from treeline.operators.ranking import most_frequent_first, top_k_per_group
from treeline.operators.records import parse_messages
from treeline.reports.standard import TOP_SPECIES, height_statistics
from treeline.reports.summary import height_aggs, roll_up, tree_count_aggs
from treeline.schemas import HEIGHT, MESSAGE_ID, MESSAGE_ORDER
from treeline.sources.scratch import materialize
from treeline.sources.tables import VersionedTable
from treeline.streaming.job import StatefulJob, StreamJob
from treeline.streaming.repeats import SeenOffsets
from treeline.streaming.replay import rebuild_from_log


class _SummaryJob(StreamJob):
    """Aggregates each batch's new messages by one key and merges them into a summary table."""

    def __init__(self, spark: SparkSession, base_dir: str, key: str, agg_schema: str):
        super().__init__(spark, base_dir)
        self._key = key
        self._offsets = SeenOffsets(spark, f"{base_dir}/offsets")
        self._summary = VersionedTable(
            spark, f"{base_dir}/summary", f"{key} string, {agg_schema}"
        )

    @abstractmethod
    def _aggregates(self) -> list[Column]:
        """Return the aggregate expressions to compute for each group of messages."""

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        with self._offsets.admit(batch_df, batch_id) as new_messages:
            batch_summary = new_messages.groupBy(self._key).agg(*self._aggregates())
            merged = roll_up(
                batch_summary.unionByName(self._summary.read()), [self._key]
            )
            self._summary.replace(merged, batch_id)


class DistrictReport(_SummaryJob):
    """Total and remarkable-tree message counts per district."""

    def __init__(self, spark: SparkSession, base_dir: str):
        agg_schema = "total_trees bigint, remarkable_trees bigint"
        super().__init__(spark, base_dir, "arrondissement", agg_schema)

    def transform(self, source: DataFrame) -> DataFrame:
        return parse_messages(
            source, ["arrondissement", "remarquable"], keep=MESSAGE_ID
        )

    def result(self) -> DataFrame:
        return self._summary.read()

    def _aggregates(self) -> list[Column]:
        return tree_count_aggs()


class HeightReport(_SummaryJob):
    """Height statistics per species. The table also stores species below the minimum count."""

    def __init__(self, spark: SparkSession, base_dir: str):
        agg_schema = "measured_trees bigint, height_sum double, max_height double, min_height double"
        super().__init__(spark, base_dir, "espece", agg_schema)

    def transform(self, source: DataFrame) -> DataFrame:
        return parse_messages(source, ["espece", HEIGHT], keep=MESSAGE_ID)

    def result(self) -> DataFrame:
        return height_statistics(self._summary.read())

    def _aggregates(self) -> list[Column]:
        return height_aggs()


class SpeciesRanking(StatefulJob):
    """The most frequent species, counting each tree once under its latest species.

    Each tree in a batch decrements the count of its previous species and increments its latest.
    """

    def __init__(self, spark: SparkSession, base_dir: str, k: int = TOP_SPECIES):
        trees = VersionedTable(
            spark, f"{base_dir}/trees", "idbase string, espece string", ["idbase"]
        )
        super().__init__(spark, base_dir, trees)
        self._k = k
        self._counts = VersionedTable(
            spark, f"{base_dir}/counts", "espece string, count bigint"
        )
        self._ranking = VersionedTable(
            spark,
            f"{base_dir}/ranking",
            "species_rank int, espece string, count bigint",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        messages = parse_messages(source, ["idbase", "espece"], keep=MESSAGE_ORDER)
        return get_latest_per_tree(messages, MESSAGE_ORDER)

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialize(batch_df)
        self.table.upsert(batch_df, batch_id)
        previous_trees = near_values(
            self.table.read(before=batch_id), batch_df, "idbase"
        )
        decrements = previous_trees.join(batch_df, "idbase", "left_semi").withColumn(
            "count", F.lit(-1)
        )
        counts_and_deltas = union_all(
            [self._counts.read(), batch_df.withColumn("count", F.lit(1)), decrements]
        )
        counts = counts_and_deltas.groupBy("espece").agg(F.sum("count").alias("count"))
        self._counts.replace(counts.filter("count > 0"), batch_id)
        order = most_frequent_first("count", "espece")
        top_species = top_k_per_group(
            self._counts.read(), [], order, self._k, "species_rank"
        )
        self._ranking.replace(top_species, batch_id)

    def result(self) -> DataFrame:
        return self._ranking.read()


def stream_district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full message log and return total and remarkable counts per district."""
    return rebuild_from_log(spark, data_dir, DistrictReport)


def stream_height_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full message log and return height statistics per species."""
    return rebuild_from_log(spark, data_dir, HeightReport)


def stream_top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full message log and return the top 50 species by tree count."""
    return rebuild_from_log(spark, data_dir, SpeciesRanking)
