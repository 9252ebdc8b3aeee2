"""Exact substring deduplication of a corpus, using one suffix array per shard.

A window is a substring of `length` bytes. Its anchor (minimizer) is the minimum hash of its k-grams,
so equal windows have equal anchors. Consecutive windows with the same anchor form a segment.
Segments are sharded by anchor, which puts all occurrences of a window in the same shard, so the
per-shard suffix arrays find exactly the same duplicates as a global suffix array.

Three optimizations reduce the number and size of shards without changing the result. A segment whose
anchor occurs only once in the corpus cannot contain duplicates and is skipped. Identical segments are
capped at two copies, which is enough to detect duplication. Skewed anchors, which have too many
distinct segments, are split recursively using longer anchors, up to the full window length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treeline.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)
from treeline.llm.corpus import utf8_bytes, row_key, store
from treeline.llm.suffix_array import compute_permuted_lcp, suffix_array
from treeline.operators.combine import null_safe_join
from treeline.sources.scratch import create_scratch_dir, scratch_scope

SHARD_BYTES = 1_000_000

# Number of windows hashed per chunk, to bound memory usage on very long texts.
_SEGMENT_SIZE = 1 << 18
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


def remove_repeated_substrings(
    documents: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a `length`-byte substring that also occurs
    elsewhere, in the same or another row. All occurrences are removed, including overlapping ones,
    so duplicate rows are emptied. `spans` are the maximal removed ranges, as `start` and exclusive
    `stop`; they may split a multibyte character. Nothing is removed from null or empty texts, or
    from those shorter than `length`. IDs may be null or duplicated, other columns are ignored, and
    empty input produces empty output.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts_df = documents.select(row_key().alias("key"), utf8_bytes().alias("text"))
    anchor_lengths = sorted({-(-length // 6), length - length // 25, length})
    spans_dir = create_scratch_dir(documents.sparkSession, "spans")
    with scratch_scope():
        ranges_df = _find_repeated_ranges(texts_df, length, anchor_lengths, shard_bytes)
        spans = F.collect_set(F.array("start", "stop")).alias("spans")
        spans_df = store(ranges_df.groupBy("key").agg(spans), spans_dir)
    return (
        null_safe_join(texts_df, spans_df, ["key"], "left")
        .select(F.col("key.doc_id").cast("long").alias("doc_id"), "text", "spans")
        .mapInArrow(
            _remove_spans_from_batches,
            "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary",
        )
    )


def _find_repeated_ranges(
    texts_df: DataFrame, length: int, anchor_lengths: list[int], shard_bytes: int
) -> DataFrame:
    """Return the `key`, `start` and `stop` of ranges covering all repeated windows in `texts_df`."""
    segments_df = _segments_with_duplicate_anchors(texts_df, length, anchor_lengths[0])
    distinct_df = segments_df.groupBy("anchor", "digest", "size").agg(
        F.least(F.count("*"), F.lit(2)).cast("int").alias("copies"),
        F.min(F.struct("key", "start")).alias("sample"),
    )
    contents_df = store(_with_segment_text(distinct_df, texts_df))
    candidates_df = contents_df.withColumn(
        "text", F.explode(F.array_repeat("text", "copies"))
    )

    total_bytes = F.sum(F.col("size") * F.col("copies"))
    can_split = F.lit(len(anchor_lengths) > 1)
    anchors_df = contents_df.groupBy("anchor").agg(
        (can_split & (total_bytes > shard_bytes)).alias("crowded")
    )
    skewed_anchors_df = store(anchors_df.filter("crowded").select("anchor"))
    num_shards = (contents_df.agg(total_bytes).first()[0] or 0) // shard_bytes + 1

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        return _find_duplicate_ranges(shard, length)

    ranges_df = (
        null_safe_join(candidates_df, skewed_anchors_df, ["anchor"], "left_anti")
        .select(
            "digest",
            "text",
            F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).alias("shard"),
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_duplicates, "key binary, start long, stop long")
    )
    if not skewed_anchors_df.isEmpty():
        skewed_df = null_safe_join(
            candidates_df, skewed_anchors_df, ["anchor"]
        ).selectExpr("digest AS key", "text")
        ranges_df = ranges_df.union(
            _find_repeated_ranges(
                skewed_df, length, anchor_lengths[1:], shard_bytes
            ).distinct()
        )
    return null_safe_join(
        segments_df, ranges_df.toDF("digest", "from", "to"), ["digest"]
    ).selectExpr("key", "start + `from` AS start", "start + `to` AS stop")


def _segments_with_duplicate_anchors(
    texts_df: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Materialize and return the segments whose anchor occurs more than once."""
    fields = "start long, size long, anchor long, recurs boolean, digest binary"
    schema = f"key {texts_df.schema['key'].dataType.simpleString()}, {fields}"
    segments_dir = create_scratch_dir(texts_df.sparkSession, "segments")
    with scratch_scope():
        eligible_df = texts_df.filter(F.octet_length("text") >= length)
        segments_df = store(
            eligible_df.mapInArrow(
                partial(_segment_batches, length, anchor_length), schema
            )
        )
        occurrences = F.sum(1 + F.col("recurs").cast("int")).alias("occurrences")
        duplicate_anchors_df = (
            segments_df.groupBy("anchor").agg(occurrences).filter("occurrences > 1")
        )
        return store(
            null_safe_join(segments_df, duplicate_anchors_df, ["anchor"], "left_semi"),
            segments_dir,
        )


def _segment_batches(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts, digests = [], []
        for row_index, value in enumerate(batch["text"]):
            text = value.as_py()
            for offset in range(0, len(text) - length + 1, _SEGMENT_SIZE):
                chunk = text[offset : offset + _SEGMENT_SIZE + length - 1]
                starts, sizes, anchors, anchor_repeats = _compute_segments(
                    chunk, length, anchor_length
                )
                parts.append(
                    (
                        np.full(len(starts), row_index),
                        starts + offset,
                        sizes,
                        anchors,
                        anchor_repeats,
                    )
                )
                spans = zip(starts.tolist(), (starts + sizes).tolist())
                digests += [
                    xxhash.xxh3_128_digest(chunk[start:stop]) for start, stop in spans
                ]
        row_indices, *columns = map(np.concatenate, zip(*parts))
        column_names = ["key", "start", "size", "anchor", "recurs", "digest"]
        yield pa.record_batch(
            [batch["key"].take(row_indices), *columns, digests], names=column_names
        )


def _compute_segments(
    text: bytes, length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, size and anchor, and whether the anchor repeats within it."""
    kgrams_per_window = length - anchor_length + 1
    hashes = _BYTE_HASHES[np.frombuffer(text, np.uint8)]
    for step in _doubling_steps(anchor_length):
        hashes = (hashes[:-step] ^ hashes[:-step] >> 29) * GOLDEN_GAMMA + hashes[step:]
    min_hashes = hashes
    for step in _doubling_steps(kgrams_per_window):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

    run_offsets = np.flatnonzero(np.append(run_start_mask(min_hashes), True))
    segments_per_run = -(-np.diff(run_offsets) // kgrams_per_window)
    starts = np.repeat(
        run_offsets[:-1], segments_per_run
    ) + kgrams_per_window * concat_ranges(0, segments_per_run)
    sizes = np.diff(starts, append=len(min_hashes)) + length - 1
    # If the anchor slides out of the window but the minimum is unchanged, the anchor must occur again.
    repeat_mask = (hashes[: len(min_hashes) - 1] == min_hashes[:-1]) & (
        min_hashes[:-1] == min_hashes[1:]
    )
    anchor_repeats = np.logical_or.reduceat(np.append(repeat_mask, False), starts)
    return starts, sizes, min_hashes[starts].view(np.int64), anchor_repeats


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the increments that grow a span from 1 to `width`, at most doubling it each time."""
    span = 1
    while span < width:
        yield min(span, width - span)
        span *= 2


def _with_segment_text(segments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add each distinct segment's bytes as `text`, extracted from its sample occurrence."""
    metadata_cols = ["anchor", "digest", "size", "copies"]
    segments_by_key_df = segments_df.groupBy("sample.key").agg(
        F.collect_list(F.struct(*metadata_cols, "sample.start")).alias("segments")
    )

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_buffers = [text.as_buffer() for text in batch["text"]]
            segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
            slice_cols = (
                batch["segments"].value_parent_indices(),
                segments["start"],
                segments["size"],
            )
            contents = [
                text_buffers[row_index].slice(start, size).to_pybytes()
                for row_index, start, size in zip(
                    *(column.to_pylist() for column in slice_cols)
                )
            ]
            yield segments.select(metadata_cols).append_column(
                "text", pa.array(contents, pa.binary())
            )

    schema = segments_df.select(*metadata_cols).schema.add("text", "binary")
    return (
        null_safe_join(texts_df, segments_by_key_df, ["key"])
        .dropDuplicates(["key"])
        .mapInArrow(extract_text, schema)
    )


def _find_duplicate_ranges(shard: pa.Table, length: int) -> pa.Table:
    """Return each segment's duplicate ranges. Unique separators prevent matches across segments."""
    segments = shard["text"].to_pylist()
    ends = lengths_to_offsets([len(segment) for segment in segments])[1:]
    symbols = np.frombuffer(b"".join(segments), np.uint8) + np.int32(len(segments))
    text = np.insert(symbols, ends, np.arange(len(segments))[::-1])

    predecessors, plcp = compute_permuted_lcp(text, suffix_array(text))
    is_duplicate = plcp >= length
    is_duplicate[predecessors[is_duplicate]] = True

    starts, stops = find_true_runs(is_duplicate)
    offsets = lengths_to_offsets([len(segment) + 1 for segment in segments])
    rows = np.searchsorted(offsets, starts, "right") - 1
    columns = [
        shard["digest"].take(rows),
        starts - offsets[rows],
        stops - offsets[rows] + length - 1,
    ]
    column_names = ["key", "start", "stop"]
    return (
        pa.table(columns, names=column_names)
        .group_by(column_names, use_threads=False)
        .aggregate([])
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    result_type = pa.struct(
        [("n_bytes", pa.int64()), ("spans", pa.list_(span_type)), ("kept", pa.binary())]
    )
    for batch in batches:
        pairs = zip(batch["text"], batch["spans"].to_pylist())
        rows = pa.array(
            [_remove_spans(text.as_py(), spans or []) for text, spans in pairs],
            result_type,
        )
        yield pa.RecordBatch.from_struct_array(rows).add_column(
            0, "doc_id", batch["doc_id"]
        )


def _remove_spans(
    text: bytes, spans: list[list[int]]
) -> tuple[int, list[tuple[int, int]], bytes]:
    bounds = [0]
    for start, stop in sorted(spans):
        if len(bounds) > 1 and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], stop)
        else:
            bounds += [start, stop]
    retained_bytes = b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], [*bounds[1::2], len(text)])
    )
    return len(text), list(zip(bounds[1::2], bounds[2::2])), retained_bytes
