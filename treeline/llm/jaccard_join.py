"""Exact Jaccard similarity self-join using parity sketches, and near-duplicate clustering.

1. Sketch each text once for every size band in which it could have a match. Identical shingle sets
   are deduplicated and treated as one set from here on.
2. Join sets on their sketch blocks. By the pigeonhole principle a set needs only its rarest blocks
   (prefix filtering), so common boilerplate generates no candidates and most sets are pruned.
3. Assign the sets that share a block to the one with the highest centrality. Every similar pair
   falls within one such neighbourhood, which is partitioned into tiles of bounded size.
4. Compare the sets of each tile in one task: filter by Hamming distance, then verify exactly.

Clustering skips comparisons between sets that are already connected. The cost of a large cluster of
near-duplicates is then linear in its size, and only sets outside it are compared with all others.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treeline.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    rebatch_by_size,
)
from treeline.llm.corpus import utf8_bytes, row_key, store, join_metadata
from treeline.llm.parcels import (
    SHUFFLE_MESSAGE_SCHEMA,
    to_record_batch,
    scatter,
    concat_columns,
    decode_messages,
)
from treeline.llm.parity_sketch import (
    SimilarityConfig,
    block_keys,
    compute_parity_sketch,
)
from treeline.operators.combine import null_safe_join
from treeline.operators.components import connected_components
from treeline.sources.scratch import create_scratch_dir, scratch_scope

TILE_SETS = 256
TILE_SHINGLES = 2_000_000

_BATCH_BYTES = 2_000_000
_KEYS_PER_SHARD = 1_000_000
_EDGE_SCHEMA = "source binary, target binary, jaccard double"


def cluster_similar_documents(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Cluster similar documents, returning `doc_id`, `n_shingles` and `component_id` for each row.

    `component_id` is the smallest id in the row's connected component, including its own. Null and
    empty texts have no shingles and match nothing. Rows with a null or duplicate id are matched on
    their own text like any other. Other columns are ignored; empty input gives an empty result.
    """
    members = _assign_clusters(documents, config, tile_sets)
    component_id = F.col("first.key.doc_id").alias("component_id")
    return members.select("key.doc_id", F.col("size").alias("n_shingles"), component_id)


def deduplicate_similar(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns unchanged.

    If that row is duplicated, one copy is kept. Rows without words match nothing, so all are kept.
    """
    clustered = _assign_clusters(documents, config, TILE_SETS).filter("group_size > 1")
    keep_flags = store(
        clustered.selectExpr("key", "key = first.key AS stays").distinct()
    )
    rows = documents.select(row_key().alias("key"), F.struct("*").alias("row"))
    representatives = join_metadata(
        rows, keep_flags.filter("stays"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return (
        join_metadata(rows, keep_flags, "key", "left_anti")
        .union(representatives)
        .select("row.*")
    )


def find_similar_pairs(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = TILE_SETS,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id` and `class_id`, and all pairs of similar classes.

    A class consists of the rows with the same shingle set and is identified by its smallest id.
    Each pair has `left_id`, `right_id` and `jaccard`. The number of pairs is quadratic in cluster
    size, so use `cluster_similar_documents` if only the clusters are needed. Null or empty texts
    and null or duplicate ids are handled as in that function.
    """
    rows, shingle_sets, neighbourhoods = _find_candidates(documents, config)
    tiled_join = _TiledJoin(shingle_sets, config, tile_sets)
    members = tiled_join.sliced(neighbourhoods.withColumn("label", F.col("digest")))
    edges = tiled_join.compare(
        tiled_join.crossed(members, members), transitive=False
    ).distinct()

    classes = (
        rows.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("key.doc_id").alias("class_id"))
    )
    for endpoint in ("source", "target"):
        edges = null_safe_join(
            edges, classes.toDF(endpoint, f"{endpoint}_id"), [endpoint]
        )
    pair_ids = F.array_sort(F.array("source_id", "target_id"))
    membership = null_safe_join(rows, classes, ["digest"], "left").select(
        "key.doc_id", F.coalesce("class_id", "key.doc_id").alias("class_id")
    )
    return membership, edges.select(
        pair_ids[0].alias("left_id"), pair_ids[1].alias("right_id"), "jaccard"
    )


def _assign_clusters(
    documents: DataFrame, config: SimilarityConfig, tile_sets: int
) -> DataFrame:
    """Materialize each row's `key` and `size` with its cluster's `first` row and `group_size`."""
    output_dir = create_scratch_dir(documents.sparkSession, "groups")
    with scratch_scope():
        rows, shingle_sets, neighbourhoods = _find_candidates(documents, config)
        labels = _connect(neighbourhoods, _TiledJoin(shingle_sets, config, tile_sets))
        sort_key = F.struct(F.isnull("key.doc_id").alias("nameless"), "key")
        labelled = _attach_labels(rows.filter("size > 0"), labels)
        clusters = labelled.groupBy("label").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("group_size")
        )
        clustered = null_safe_join(labelled, clusters, ["label"]).select(
            "key", "size", "first", "group_size"
        )
        empty_docs = rows.filter("size = 0").select("key", "size", sort_key, F.lit(1))
        return store(clustered.union(empty_docs), output_dir)


def _find_candidates(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, ...]:
    """Return each row's shingle set `digest`, the candidate sets, and their neighbourhoods."""
    texts = documents.select(row_key().alias("key"), utf8_bytes().alias("text"))
    fields = "size long, digest binary, bands_up long, spare int, blocks array<long>"
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {fields}"
    sketched = texts.mapInArrow(partial(_sketch_texts, config), schema)
    entry_columns = {
        "entry": F.monotonically_increasing_id(),
        "n_blocks": F.size("blocks"),
    }
    entries = store(sketched.withColumns(entry_columns))
    rows = entries.filter("bands_up = 0").select("key", "size", "digest")

    rare_blocks = _select_rarest_blocks(entries)
    centres = rare_blocks.groupBy("block").agg(
        F.max(F.struct("centrality", "entry"))["entry"].alias("centre"),
        F.count("*").alias("sets"),
    )
    neighbourhoods = null_safe_join(
        rare_blocks, centres.filter("sets > 1"), ["block"]
    ).select("centre", "digest", "size")
    neighbourhoods = store(neighbourhoods.distinct())

    by_digest = null_safe_join(
        rows, neighbourhoods.select("digest"), ["digest"], "left_semi"
    ).groupBy("digest")
    candidate_texts = join_metadata(
        texts, store(by_digest.agg(F.min("key").alias("key"))), "key", "inner"
    )
    shingle_sets = candidate_texts.dropDuplicates(["digest"]).mapInArrow(
        partial(_shingle_texts, config), "digest binary, shingles binary"
    )
    return rows, store(shingle_sets), neighbourhoods


def _sketch_texts(
    config: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an entry per text and band, with its block keys and how many can be pruned (`spare`)."""
    for texts in rebatch_by_size(batches, "text", _BATCH_BYTES):
        entries = []
        for row_index, shingles in enumerate(
            config.shingle_sets(texts["text"].to_pylist())
        ):
            size = len(shingles)
            digest = xxhash.xxh3_128_digest(shingles)
            for band_offset, band_max in enumerate(config.bands(size)):
                keys = block_keys(shingles, config.blocks(band_max), seed=band_max)
                n_prunable = len(keys) - config.blocks_needed(size, band_max)
                if size and n_prunable < 0:
                    # Add a fallback key: two sketches this sparse may match only on empty blocks.
                    keys = np.append(keys, band_max)
                entries.append(
                    (row_index, size, digest, band_offset, max(n_prunable, 0), keys)
                )
        row_indices, sizes, digests, band_offsets, prunable_counts, keys = zip(*entries)
        blocks = pa.ListArray.from_arrays(
            lengths_to_offsets([*map(len, keys)]), np.concatenate(keys)
        )
        columns = [sizes, digests, band_offsets, np.array(prunable_counts, np.int32)]
        yield from pa.table(
            [texts["key"].take(list(row_indices)), *map(pa.array, columns), blocks],
            names=["key", "size", "digest", "bands_up", "spare", "blocks"],
        ).to_batches()


def _select_rarest_blocks(entries: DataFrame) -> DataFrame:
    """Return the shared blocks of each distinct set, excluding its `spare` most frequent ones."""
    distinct = entries.groupBy("digest", "size", "bands_up").agg(
        F.min("entry").alias("entry"), F.min("spare").alias("spare")
    )
    shared = (
        _find_shared_blocks(entries)
        .groupBy("entry")
        .agg(F.collect_list("block").alias("blocks"))
    )
    candidates = store(
        distinct.join(shared, "entry").filter(F.size("blocks") > F.col("spare"))
    )

    blocks = candidates.select("entry", F.explode("blocks").alias("block"))
    block_counts = blocks.groupBy("block").count().filter("count > 1")
    ranking = F.sort_array(F.collect_list(F.struct("count", "block")), asc=False).alias(
        "ranking"
    )
    ranked = (
        null_safe_join(blocks, block_counts, ["block"]).groupBy("entry").agg(ranking)
    )
    rarest = F.slice("ranking", F.col("spare") + 1, F.size("ranking")).alias("rarest")
    prefixes = store(
        candidates.join(ranked, "entry").select("entry", "digest", "size", rarest)
    )
    centrality = F.aggregate(
        "rarest.count", F.lit(0).cast("long"), lambda total, n: total + n
    )
    return prefixes.withColumn("centrality", centrality).select(
        "entry",
        "digest",
        "size",
        "centrality",
        F.explode("rarest.block").alias("block"),
    )


def _find_shared_blocks(entries: DataFrame) -> DataFrame:
    """Return the (`entry`, `block`) pairs whose block occurs more than once.

    A block duplicated within one batch is already known to be shared. To avoid skew from hot keys,
    its entries are distributed across all shards, and its own shard receives a single marker record
    (entry -1) in their place.
    """
    n_shards = (entries.agg(F.sum("n_blocks")).first()[0] or 0) // _KEYS_PER_SHARD + 1

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_size(batches, "blocks", _KEYS_PER_SHARD):
            block_lists = rows["blocks"].combine_chunks()
            blocks = block_lists.flatten().to_numpy()
            entry_ids = np.repeat(rows["entry"].to_numpy(), block_lists.value_lengths())
            known_shared = _duplicate_mask(blocks)
            markers = np.unique(blocks[known_shared])
            partition_keys = np.where(
                known_shared, mix64(entry_ids.view(np.uint64)).view(np.int64), blocks
            )
            records = [
                (blocks, entry_ids, known_shared, partition_keys),
                (
                    markers,
                    np.full(len(markers), -1),
                    np.zeros(len(markers), bool),
                    markers,
                ),
            ]
            *columns, partition_keys = concat_columns(reversed(records))
            yield to_record_batch(scatter(partition_keys % n_shards, 0, columns))

    def filter_shared_blocks(messages: pa.Table) -> pa.Table:
        blocks, entry_ids, known_shared = concat_columns(
            columns for _, columns in decode_messages(messages)
        )
        is_shared = ((known_shared > 0) | _duplicate_mask(blocks)) & (entry_ids >= 0)
        return pa.table({"entry": entry_ids[is_shared], "block": blocks[is_shared]})

    messages = entries.select("entry", "blocks").mapInArrow(
        partition_blocks, SHUFFLE_MESSAGE_SCHEMA
    )
    return messages.groupBy("to").applyInArrow(
        filter_shared_blocks, "entry long, block long"
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_duplicate = np.empty(len(values), bool)
    is_run_start = run_start_mask(values[order])
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return is_duplicate


def _shingle_texts(
    config: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in rebatch_by_size(batches, "text", _BATCH_BYTES):
        shingle_sets = [
            shingles.tobytes()
            for shingles in config.shingle_sets(texts["text"].to_pylist())
        ]
        yield from pa.table(
            {"digest": texts["digest"], "shingles": shingle_sets}
        ).to_batches()


@dataclass(frozen=True)
class _TiledJoin:
    """Partitions neighbourhoods into tiles and compares the shingle `sets` within each tile."""

    sets: DataFrame
    similarity: SimilarityConfig
    tile_sets: int

    def sliced(self, members: DataFrame) -> DataFrame:
        """Add a `slices` column with the number of slices each neighbourhood needs."""
        load_factor = F.greatest(
            F.count("*") / self.tile_sets, F.sum("size") / TILE_SHINGLES
        )
        slice_counts = members.groupBy("centre").agg(
            F.ceil(load_factor).alias("slices")
        )
        return null_safe_join(members.drop("slices"), slice_counts, ["centre"])

    def crossed(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Build a `tile` for each pair of `left` and `right` slices with the same centre."""

        def replicate_to_tiles(
            members: DataFrame, other_side: DataFrame, tile_columns: Iterable[str]
        ) -> DataFrame:
            slice_counts = other_side.select(
                "centre", F.col("slices").alias("others")
            ).distinct()
            joined = null_safe_join(members, slice_counts, ["centre"]).withColumn(
                "own", _slice_id(F.lit(0))
            )
            joined = joined.withColumn(
                "other", F.explode(F.sequence(F.lit(0), F.col("others") - 1))
            )
            return joined.select(
                "centre", "digest", "label", F.array(*tile_columns).alias("tile")
            )

        left_tiles = replicate_to_tiles(left, right, ["own", "other"])
        return left_tiles.union(
            replicate_to_tiles(right, left, ["other", "own"])
        ).distinct()

    def compare(self, tiles: DataFrame, transitive: bool = True) -> DataFrame:
        """Return edges between similar sets that share a tile and have different labels."""
        config = self.similarity

        def find_edges(tile: pa.Table) -> pa.Table:
            return _find_tile_edges(tile, config, transitive)

        with_shingles = null_safe_join(
            tiles.select("centre", "tile", "digest", "label"), self.sets, ["digest"]
        )
        return with_shingles.groupBy("centre", "tile").applyInArrow(
            find_edges, _EDGE_SCHEMA
        )


def _slice_id(seed: Column) -> Column:
    return F.pmod(F.xxhash64("digest", "centre", seed), "slices")


def _attach_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    joined = null_safe_join(members, labels.toDF("digest", "label"), ["digest"], "left")
    return joined.withColumn("label", F.coalesce("label", "digest"))


def _connect(neighbourhoods: DataFrame, tiled_join: _TiledJoin) -> DataFrame:
    """Return the digest and connected component label of each set that has a match."""
    members = store(tiled_join.sliced(neighbourhoods))
    # Slice each large neighbourhood with two seeds so a cluster can connect across all its slices.
    seeded = members.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.least("slices", F.lit(2))))
    )
    tile_columns = {
        "tile": F.array("cut", _slice_id(F.col("cut"))),
        "label": F.col("digest"),
    }
    edges = store(tiled_join.compare(seeded.withColumns(tile_columns)).drop("jaccard"))
    labels = connected_components(edges)

    multi_slice = members.filter("slices > 1")
    if multi_slice.isEmpty():
        return labels
    multi_slice = store(_attach_labels(multi_slice, labels))
    cluster_sizes = multi_slice.groupBy("centre", "label").count()
    largest = cluster_sizes.groupBy("centre").agg(
        F.max(F.struct("count", "label"))["label"].alias("label")
    )
    remaining = store(
        tiled_join.sliced(
            null_safe_join(multi_slice, largest, ["centre", "label"], "left_anti")
        )
    )
    new_edges = store(
        tiled_join.compare(tiled_join.crossed(remaining, multi_slice)).drop("jaccard")
    )
    return (
        labels if new_edges.isEmpty() else connected_components(edges.union(new_edges))
    )


def _find_tile_edges(
    tile: pa.Table, config: SimilarityConfig, transitive: bool
) -> pa.Table:
    """Return edges between similar sets in a tile. If `transitive`, skip already connected pairs."""
    tile = tile.sort_by("digest")
    shingle_sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    labels = (
        tile["label"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = np.stack(
        [
            compute_parity_sketch(shingles, config.blocks(sizes.max()))
            for shingles in shingle_sets
        ]
    )

    edges = []
    for i in range(1, len(shingle_sets)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
        for j in candidates[
            distances <= config.max_difference(sizes[i], sizes[candidates])
        ]:
            if labels[j] == labels[i]:
                continue
            overlap = len(
                np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
            )
            if config.accepts(overlap, union := sizes[i] + sizes[j] - overlap):
                edges.append((j, i, overlap, union))
                if transitive:
                    labels[labels == labels[j]] = labels[i]
    sources, targets, overlap, union = np.array(edges, np.int64).reshape(-1, 4).T
    endpoints = {
        "source": tile["digest"].take(sources),
        "target": tile["digest"].take(targets),
    }
    return pa.table({**endpoints, "jaccard": overlap / union})
