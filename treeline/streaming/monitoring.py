"""Streaming jobs that monitor the volume and timing of the message feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treeline.functions.times import truncate_to_hour, timestamp_ntz_literal
from treeline.operators.combine import union_all
from treeline.operators.records import parse_messages
from treeline.schemas import MESSAGE_ID, MESSAGE_ORDER
from treeline.sources.tables import BatchTable, VersionedTable
from treeline.streaming.job import StreamJob
from treeline.streaming.repeats import SeenOffsets
from treeline.streaming.replay import rebuild_from_log

WINDOW_START_COLUMN = "window_start"
BURST_GAP = timedelta(minutes=5)


class HourlyIntake(StreamJob):
    """Track volume, invalid messages and exact distinct tree counts per event-time hour.

    Messages and (hour, tree) pairs are deduplicated against earlier batches before counting,
    which makes all metrics additive.
    """

    _FIGURES = ("messages", "without_id", "without_point", "trees", "payload_bytes")

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        metrics_ddl = ", ".join(f"{name} bigint" for name in self._FIGURES)
        self._hours = VersionedTable(
            spark,
            f"{base_dir}/hours",
            f"{WINDOW_START_COLUMN} timestamp_ntz, {metrics_ddl}",
        )
        self._trees = BatchTable(
            spark,
            f"{base_dir}/trees",
            f"{WINDOW_START_COLUMN} timestamp_ntz, idbase string",
        )
        self._offsets = SeenOffsets(spark, f"{base_dir}/offsets")

    def transform(self, source: DataFrame) -> DataFrame:
        return parse_messages(
            source, ["idbase", "lon", "lat"], [*MESSAGE_ORDER, "payload"]
        ).select(
            *MESSAGE_ID,
            "idbase",
            truncate_to_hour(F.col("msg_ts")).alias(WINDOW_START_COLUMN),
            (F.isnull("lon") | F.isnull("lat")).alias("without_point"),
            F.octet_length("payload").alias("payload_bytes"),
        )

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        with self._offsets.admit(batch_df, batch_id) as new_messages:
            message_metrics = new_messages.groupBy(WINDOW_START_COLUMN).agg(
                F.count("*").alias("messages"),
                F.count_if(F.isnull("idbase")).alias("without_id"),
                F.count_if("without_point").alias("without_point"),
                F.sum("payload_bytes").alias("payload_bytes"),
            )
            tree_counts = (
                self._new_trees(batch_df, batch_id)
                .groupBy(WINDOW_START_COLUMN)
                .agg(F.count("*").alias("trees"))
            )
            by_hour = union_all(
                [self._hours.read(), message_metrics, tree_counts]
            ).groupBy(WINDOW_START_COLUMN)
            sums = (F.zeroifnull(F.sum(name)).alias(name) for name in self._FIGURES)
            self._hours.replace(by_hour.agg(*sums), batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()

    def _new_trees(self, messages: DataFrame, batch_id: str) -> DataFrame:
        # Filter on the batch's earliest hour so Parquet statistics can skip older files.
        min_hour = messages.agg(F.min(WINDOW_START_COLUMN)).first()[0] or datetime.max
        existing_trees = self._trees.read().filter(
            F.col(WINDOW_START_COLUMN) >= timestamp_ntz_literal(min_hour)
        )
        batch_trees = (
            messages.filter(F.col("idbase").isNotNull())
            .select(WINDOW_START_COLUMN, "idbase")
            .distinct()
        )
        self._trees.append(
            batch_trees.join(existing_trees, batch_trees.columns, "left_anti"), batch_id
        )
        return self._trees.read([batch_id])


class ProducerBursts(StreamJob):
    """Sessionize each log partition into bursts of consecutive messages at most `gap` apart."""

    def __init__(self, spark: SparkSession, base_dir: str, gap: timedelta = BURST_GAP):
        super().__init__(spark, base_dir)
        self._gap = gap
        schema = (
            "msg_partition bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, "
            "messages bigint, first_offset bigint, last_offset bigint"
        )
        self._bursts = VersionedTable(spark, f"{base_dir}/bursts", schema)
        self._offsets = SeenOffsets(spark, f"{base_dir}/offsets")

    def transform(self, source: DataFrame) -> DataFrame:
        return source.select(*MESSAGE_ORDER)

    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        with self._offsets.admit(batch_df, batch_id) as new_messages:
            intervals = self._spans(new_messages).unionByName(self._bursts.read())
            self._bursts.replace(self._join_close(intervals), batch_id)

    def result(self) -> DataFrame:
        return self._bursts.read()

    def _spans(self, messages: DataFrame) -> DataFrame:
        # Messages in a tumbling window of length `gap` belong to one burst. Pre-aggregating them
        # bounds the rows per partition by the time range covered, regardless of message volume.
        tumbling_window = F.window(
            "msg_ts", f"{self._gap // timedelta(microseconds=1)} microseconds"
        )
        intervals = messages.groupBy("msg_partition", tumbling_window).agg(
            F.min("msg_ts").alias("burst_start"),
            F.max("msg_ts").alias("burst_end"),
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        return intervals.drop("window")

    def _join_close(self, intervals: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("msg_partition").orderBy("burst_start")
        max_previous_end = F.max("burst_end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_silence",
                F.col("burst_start") - max_previous_end > F.lit(self._gap),
            )
            .withColumn("burst", F.count_if("after_silence").over(window_spec))
            .groupBy("msg_partition", "burst")
            .agg(
                F.min("burst_start").alias("burst_start"),
                F.max("burst_end").alias("burst_end"),
                F.sum("messages").alias("messages"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
            )
        )


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, invalid message and distinct tree counts from the message log."""
    return rebuild_from_log(spark, data_dir, HourlyIntake)


def stream_producer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of producer activity in each partition of the message log."""
    return rebuild_from_log(spark, data_dir, ProducerBursts)
