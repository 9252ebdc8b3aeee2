"""Base classes for streaming jobs, covering checkpointing, query lifecycle and recovery."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from treeline.session import default_settings
from treeline.sources.scratch import scratch_scope
from treeline.sources.tables import BatchTable, VersionedTable

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `base_dir`.

    Spark replays the last micro-batch after a crash, so `store` must be idempotent per batch ID.
    The tables in `treeline.sources.tables` provide this guarantee.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.home = base_dir

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to `source`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(
        self, source: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint, running every `trigger_interval` or until caught up.

        `trigger_interval` is a processing-time interval such as "1 minute".
        """
        return (
            self.transform(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.home}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(
                lambda batch_df, epoch_id: self._process(
                    batch_df, self._batch_name(epoch_id)
                )
            )
            .start()
        )

    def run(self, source: DataFrame, trigger_interval: str | None = None) -> None:
        """Process all new data since the last run, then stop unless `trigger_interval` is set."""
        self.start(source, trigger_interval).awaitTermination()

    def _batch_name(self, epoch_id: int) -> str:
        # A new checkpoint resets the epoch ID but also changes the query ID, so the pair is unique.
        return f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{epoch_id}"

    @scratch_scope()
    def _process(self, batch_df: DataFrame, batch_id: str) -> None:
        self.store(batch_df, batch_id)


class StatefulJob(StreamJob):
    """A streaming job that aggregates in Spark's state store and writes updated groups to `table`.

    Late messages must not be dropped, so there is no watermark and state is never evicted.
    RocksDB keeps the state off-heap unless the session configures another provider.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, base_dir: str, table: BatchTable | VersionedTable
    ):
        super().__init__(spark, base_dir)
        self.table = table

    def result(self) -> DataFrame:
        return self.table.read()

    def start(
        self, source: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Changelog checkpointing makes small batches cheap in a long-running stream,
        # but every restart has to replay the changelogs.
        settings = {
            f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": (
                "true" if trigger_interval else "false"
            ),
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        }
        with default_settings(self.spark, settings):
            return super().start(source, trigger_interval)

    def _process(self, batch_df: DataFrame, batch_id: str) -> None:
        # The table skips a replayed batch, but the state store only commits if it is evaluated.
        if self.table.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        super()._process(batch_df, batch_id)
