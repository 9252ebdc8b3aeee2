"""Shuffle many small numeric records as a few compressed rows.

One Spark row per n-gram or signature would take several times the space of the source text.
Instead, each task compresses all its records for a destination into a single row, a shuffle
message, and Spark shuffles and groups those messages.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.llm.arrays import run_start_mask
from treeline.llm.corpus import LOW_FOOTPRINT_WRITE_CONF, resolve_filesystem
from treeline.session import default_settings

Columns = list[np.ndarray]
# (destination, tag, record columns). The destination sorts incoming messages by tag.
ShuffleMessage = tuple[int, int, Sequence[np.ndarray]]

SHUFFLE_MESSAGE_SCHEMA = "to long, tag long, records long, data binary"

_PLAIN, _ASCENDING, _FLOATS = range(3)
# Per-column header: encoding, bytes per value, and number of values.
_HEADER_FORMAT = "<BBQ"


def compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress columns of 64-bit numbers, splitting integer columns into byte planes."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for column in columns:
        if column.dtype.kind == "f":
            encoding, width, planes = _FLOATS, 8, [column]
        else:
            encoding = _PLAIN
            values = np.ascontiguousarray(column, "<i8")
            if np.all(values[1:] >= values[:-1]):
                encoding = _ASCENDING
                values = np.diff(values, prepend=0)
            width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
            planes = values.view(np.uint8).reshape(-1, 8).T[:width]
        chunks.append(
            compressor.compress(
                struct.pack(_HEADER_FORMAT, encoding, width, len(column))
            )
        )
        for plane in planes:
            chunks.append(compressor.compress(np.ascontiguousarray(plane)))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def decompress_columns(data: bytes) -> Columns:
    """Decompress the output of `compress_columns`. Integers are returned as signed values."""
    raw = zstandard.ZstdDecompressor().decompressobj().decompress(data)
    offset = 0
    columns = []
    while offset < len(raw):
        encoding, width, length = struct.unpack_from(_HEADER_FORMAT, raw, offset)
        offset += struct.calcsize(_HEADER_FORMAT)
        body = np.frombuffer(raw, np.uint8, width * length, offset)
        offset += body.size
        if encoding == _FLOATS:
            columns.append(body.view(np.float64).copy())
            continue
        values = np.zeros(length, "<i8")
        for byte_idx, plane in enumerate(body.reshape(width, length)):
            values.view(np.uint8)[byte_idx::8] = plane
        columns.append(np.cumsum(values) if encoding == _ASCENDING else values)
    return columns


def scatter(
    destinations: np.ndarray, tag: int, columns: Sequence[np.ndarray]
) -> Iterator[ShuffleMessage]:
    """Yield one message per destination, preserving record order."""
    order = _scatter_order(destinations)
    for indices in np.split(order, np.flatnonzero(run_start_mask(destinations[order])))[
        1:
    ]:
        yield int(destinations[indices[0]]), tag, [
            column[indices] for column in columns
        ]


def gather(destinations: np.ndarray, replies: Iterable[Columns]) -> Columns:
    """Align `replies`, given in ascending destination order, with the records passed to `scatter`."""
    order = _scatter_order(destinations)
    columns = concat_columns(replies)
    for column in columns:
        column[order] = column.copy()
    return columns


def concat_columns(parts: Iterable[Columns]) -> Columns:
    """Concatenate the records of several messages, column by column."""
    return [np.concatenate(chunks) for chunks in zip(*parts)]


def to_record_batch(messages: Iterable[ShuffleMessage]) -> pa.RecordBatch:
    """Encode messages as a record batch with `SHUFFLE_MESSAGE_SCHEMA`."""
    rows = [
        (destination, tag, len(columns[0]), compress_columns(columns))
        for destination, tag, columns in messages
    ]
    fields = [
        *((name, pa.int64()) for name in ("to", "tag", "records")),
        ("data", pa.binary()),
    ]
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))


def decode_messages(messages: pa.Table) -> Iterator[tuple[int, Columns]]:
    """Yield each message's tag and records in ascending tag order, decompressing lazily."""
    for idx in np.argsort(messages["tag"].to_numpy()):
        yield messages["tag"][idx].as_py(), decompress_columns(
            messages["data"][idx].as_py()
        )


def produce_messages(
    partition_ids_df: DataFrame, producer: Callable[[int], Iterable[ShuffleMessage]]
) -> DataFrame:
    """Return the messages `producer` emits for each id in the single-column `partition_ids_df`."""

    def produce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                to_record_batch(producer(partition_id))
                for partition_id in batch.column(0).to_pylist()
            )

    return partition_ids_df.mapInArrow(produce_batches, SHUFFLE_MESSAGE_SCHEMA)


def shuffle_and_process(
    messages_df: DataFrame,
    handler: Callable[..., Iterable[ShuffleMessage]],
    num_salts: int = 1,
) -> DataFrame:
    """Group by destination and return the messages from `handler(destination, decoded_messages)`.

    If messages can be processed independently, set `num_salts` to split each destination's
    messages across several groups.
    """

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(handler(group["to"][0].as_py(), decode_messages(group)))]
        )

    salt_columns = (
        {"lane": F.pmod(F.xxhash64("tag"), F.lit(num_salts))} if num_salts > 1 else {}
    )
    return (
        messages_df.withColumns(salt_columns)
        .groupBy("to", *salt_columns)
        .applyInArrow(process_group, SHUFFLE_MESSAGE_SCHEMA)
    )


def write_partitions(messages_df: DataFrame, table_path: str) -> None:
    """Write messages to a new Parquet table partitioned by destination."""
    with default_settings(messages_df.sparkSession, LOW_FOOTPRINT_WRITE_CONF):
        messages_df.write.parquet(table_path, partitionBy="to", compression="none")


def read_partition(table_path: str, partition_id: int) -> Columns:
    """Read the records of one partition written by `write_partitions`, from within a task.

    Returns an empty list if the partition does not exist.
    """
    filesystem, path = resolve_filesystem(f"{table_path}/to={partition_id}")
    try:
        messages = pq.read_table(
            path, columns=["data"], filesystem=filesystem, use_threads=False
        )
    except FileNotFoundError:
        filesystem.open_input_file(f"{path.rpartition('/')[0]}/_SUCCESS").close()
        return []
    return decompress_columns(messages["data"][0].as_py())


def _scatter_order(destinations: np.ndarray) -> np.ndarray:
    downcast = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    return np.argsort(downcast, kind="stable")
