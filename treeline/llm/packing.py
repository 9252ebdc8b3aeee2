"""Sequence packing by dominance reduction, followed by best-fit decreasing on the remaining pieces.

Pieces of equal length are interchangeable, so the packing is computed on the length histogram,
whose size depends only on the capacity. This yields patterns, each shared by many sequences. Spark
then ranks the pieces within each length, and a piece's rank determines its sequence and offset.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin
packing problem".
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treeline.llm.corpus import store

# A pattern lists the (length, piece count) pairs in a sequence. A batch is a pattern and
# the number of sequences that use it.
Pattern = tuple[tuple[int, int], ...]
Batch = tuple[Pattern, int]

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "pieces",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` in that sequence, without gaps.

    Raises ValueError unless every `length` is between 1 and `capacity`. Other columns are
    preserved, except that existing `sequence_id` and `offset` columns are replaced. Duplicate rows
    are placed separately, and ties are broken by row hash so that reruns are deterministic. Empty
    input returns an empty result.
    """
    piece_struct = F.struct(*pieces_df.drop("sequence_id", "offset").columns).alias(
        "piece"
    )
    hashed_df = store(
        pieces_df.select("length", piece_struct).withColumn("hash", F.xxhash64("piece"))
    )

    counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in hashed_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[length] = count
    fixed_batches, remaining_counts = reduce_instance(counts)
    layout = np.array(
        list(_generate_slots([*fixed_batches, *best_fit_decreasing(remaining_counts)])),
        np.int64,
    )
    slots_df = hashed_df.sparkSession.createDataFrame(
        pa.table([*layout.reshape(-1, 6).T], names=_SLOT_COLUMNS)
    )

    # Safe to broadcast: like the histogram, the slot table is bounded by the capacity, regardless
    # of the number of pieces.
    return (
        _rank_within_length(hashed_df)
        .join(F.broadcast(slots_df), "length")
        .withColumn("place", F.col("rank") - F.col("first_rank"))
        .filter("place >= 0 AND place < pieces")
        .selectExpr(
            "piece.*",
            "first_sequence + place div per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def reduce_instance(counts: np.ndarray) -> tuple[list[Batch], np.ndarray]:
    """Return batches that belong to an optimal packing, and the histogram of the remaining pieces.

    `counts[n]` is the number of pieces of length n, up to the capacity. A dominant set stays
    dominant when other pieces are removed, so it is fixed as many times as the counts allow.
    """
    counts, capacity, fixed_batches = counts.copy(), len(counts) - 1, []
    for length in np.flatnonzero(counts)[::-1].tolist():
        while counts[length]:
            other_counts = counts.copy()
            other_counts[length] -= 1
            completion = _find_dominant_completion(other_counts, capacity - length)
            if completion is None:
                break
            pattern = Counter([length, *completion])
            num_sequences = int(
                min(counts[size] // count for size, count in pattern.items())
            )
            np.subtract.at(counts, [length, *completion], num_sequences)
            fixed_batches.append((tuple(pattern.items()), num_sequences))
    return fixed_batches, counts


def _find_dominant_completion(counts: np.ndarray, residual: int) -> list[int] | None:
    """Return up to two piece lengths that form a dominant completion, or None if none is found.

    A completion is dominant if every other way to fill the `residual` capacity can be packed into
    its pieces.
    """
    lengths = np.repeat(np.arange(residual + 1), np.minimum(counts[: residual + 1], 3))
    if len(lengths) < 2 or lengths[-1] == residual or lengths[:2].sum() > residual:
        return lengths[-1:].tolist()
    if len(lengths) > 2 and lengths[:3].sum() <= residual:
        return None

    # For each piece, find the index of the longest preceding piece that fits together with it.
    pair_idx = (
        np.minimum(
            np.searchsorted(lengths, residual - lengths, "right"), range(len(lengths))
        )
        - 1
    )
    if lengths[-1] >= (lengths + lengths[pair_idx])[pair_idx >= 0].max():
        return lengths[-1:].tolist()
    longer = lengths[pair_idx[-1] + 1 :]
    if pair_idx[-1] >= 0 and (len(longer) < 2 or longer[:2].sum() > residual):
        return lengths[[-1, pair_idx[-1]]].tolist()
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[Batch]:
    """Assign each piece, longest first, to the fullest sequence with enough residual capacity.

    That sequence remains the best fit until the length no longer fits, so whole batches are filled
    at once. Each length adds at most two batches.
    """
    capacity = len(counts) - 1
    batches = []
    residual_key = itemgetter(0)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(batches, length, key=residual_key)
            residual, pattern, available = (
                batches.pop(idx) if idx < len(batches) else (capacity, (), remaining)
            )
            per_sequence = min(residual // length, remaining)
            used = min(remaining // per_sequence, available)
            remaining -= used * per_sequence
            insort(
                batches,
                (
                    residual - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    used,
                ),
                key=residual_key,
            )
            if pattern and used < available:
                insort(batches, (residual, pattern, available - used), key=residual_key)
    return [(pattern, num_sequences) for _, pattern, num_sequences in batches]


def _generate_slots(batches: list[Batch]) -> Iterator[tuple[int, ...]]:
    """Yield a `_SLOT_COLUMNS` row per batch and length, mapping ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_sequences in batches:
        offset = 0
        for length, count in pattern:
            yield length, next_rank[
                length
            ], count * num_sequences, sequence_id, count, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length.

    To avoid skew, each length is salted into as many buckets as there are shuffle partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("lane", F.pmod("hash", F.lit(num_partitions)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets_df = (
        salted_df.groupBy("length", "lane")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("hash")
    )
    return salted_df.join(offsets_df, ["length", "lane"]).withColumn(
        "rank", F.col("before") + row_number - 1
    )
