"""A message log backed by a Kafka topic or by a Parquet directory with the same schema."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.times import to_utc_ntz
from treeline.schemas import MESSAGE_ORIGIN, MESSAGE_SCHEMA
from treeline.sources.filesystem import Location
from treeline.sources.tables import (
    ROWS_PER_TASK,
    BatchTable,
    create_empty_df,
    read_file_stream,
    write_and_count,
)


class MessageLog(ABC):
    """A log of keyless messages, each identified by its partition and offset."""

    @abstractmethod
    def append(self, messages: DataFrame, batch_id: str | None = None) -> int:
        """Send one message per row and return the number sent.

        `messages` has a string or binary `payload`, and may identify its source request with
        `fetch_id`, `page_offset` and `item_index`. `batch_id` is an idempotency key: logs that
        support it do not send duplicates on a retry.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages from the earliest to the latest offset."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset or the reader's checkpoint."""

    def recall(self, batch_id: str) -> DataFrame | None:
        """Return a batch's messages, or None if it is missing or this log does not track batches."""
        return None


class ParquetLog(MessageLog):
    """A log stored as Parquet files. Appends are atomic, and idempotent given a batch ID.

    Each write task maps to one partition. Offsets increase across appends but are not
    contiguous, so writers need no coordination.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topic: str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        """Without a `topic`, the log is read-only and returns messages from all topics.

        `options` are passed to the file stream, for rate limits such as `maxBytesPerTrigger`.
        """
        self.spark = spark
        self.topic = topic
        self._options = options or {}
        self._stored = BatchTable(spark, path, MESSAGE_SCHEMA)

    def append(self, messages: DataFrame, batch_id: str | None = None) -> int:
        if self.topic is None:
            raise ValueError("appending to a log needs a topic")
        base_offset = len(self._stored.batches()) * ROWS_PER_TASK
        index_in_partition = F.monotonically_increasing_id().bitwiseAND(
            ROWS_PER_TASK - 1
        )
        defaults = {"msg_ts": to_utc_ntz(F.current_timestamp())}
        defaults.update(dict.fromkeys(MESSAGE_ORIGIN, F.lit(None)))
        envelope = {
            **{
                name: value
                for name, value in defaults.items()
                if name not in messages.columns
            },
            "msg_offset": index_in_partition + base_offset,
            "msg_partition": F.spark_partition_id(),
            "topic": F.lit(self.topic),
            "msg_key": F.lit(None),
            "msg_ts_type": F.lit(0),
        }
        output_df = messages.withColumns(envelope)
        return self._stored.append(output_df, batch_id or uuid4().hex, keep_empty=False)

    def recall(self, batch_id: str) -> DataFrame | None:
        return self._stored.read([batch_id]) if self._stored.has(batch_id) else None

    def read(self) -> DataFrame:
        log_dir = self._stored.folder
        if not log_dir.exists():
            return create_empty_df(self.spark, MESSAGE_SCHEMA)
        reader = self.spark.read.schema(MESSAGE_SCHEMA)
        return self._of_topic(reader.parquet(log_dir.uri, recursiveFileLookup=True))

    def stream(self) -> DataFrame:
        log_dir = self._stored.folder
        messages = read_file_stream(
            self.spark, log_dir, "parquet", MESSAGE_SCHEMA, **self._options
        )
        return self._of_topic(messages)

    def _of_topic(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.topic is None
            else messages.filter(F.col("topic") == self.topic)
        )


class KafkaLog(MessageLog):
    """A Kafka-backed log. Requires Spark's Kafka connector, whose writes are at-least-once."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ):
        """`options` are passed to the connector, for security settings or rate limits."""
        self.spark = spark
        self.topic = topic
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def append(self, messages: DataFrame, batch_id: str | None = None) -> int:
        options = {**self._options, "topic": self.topic}
        return write_and_count(
            to_kafka(messages),
            lambda df: df.write.format("kafka")
            .options(**options)
            .mode("append")
            .save(),
        )

    def read(self) -> DataFrame:
        return from_kafka(self.spark.read.load(format="kafka", **self._read_options()))

    def stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self._read_options())
        )

    def _read_options(self) -> dict[str, str]:
        return {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self._options,
        }


class JournaledLog(MessageLog):
    """A log wrapper that records completed batch IDs at `path` and skips them on retry."""

    def __init__(self, spark: SparkSession, log: MessageLog, path: str):
        self._log = log
        self._journal = Location(spark, path)

    def append(self, messages: DataFrame, batch_id: str | None = None) -> int:
        if batch_id and (self._journal / batch_id).exists():
            return 0
        sent_count = self._log.append(messages, batch_id)
        if batch_id and sent_count:
            (self._journal / batch_id).make()
        return sent_count

    def read(self) -> DataFrame:
        return self._log.read()

    def stream(self) -> DataFrame:
        return self._log.stream()


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, with their lineage columns as headers."""
    headers = [
        F.struct(F.lit(name), F.col(name).cast("string").cast("binary"))
        for name in MESSAGE_ORIGIN
        if name in messages.columns
    ]
    return messages.select(
        F.col("payload").cast("binary").alias("value"),
        F.array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema."""

    def extract_header(name: str) -> Column:
        header = F.get(F.filter("headers", lambda entry: entry.key == name), 0)
        return (
            header.value.cast("string")
            .try_cast(MESSAGE_SCHEMA[name].dataType)
            .alias(name)
        )

    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        to_utc_ntz(F.col("timestamp")).alias("msg_ts"),
        F.col("timestampType").alias("msg_ts_type"),
        *(extract_header(name) for name in MESSAGE_ORIGIN),
    )
