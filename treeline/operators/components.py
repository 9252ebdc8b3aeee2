"""Compute connected components by iterative graph contraction.

Each iteration range-partitions the edges, and each task finds local components in chunks of
bounded size. A node that appears in several chunks links their local roots, and these links
form the much smaller graph for the next iteration. The number of iterations is logarithmic in
the graph's size, regardless of its diameter, and the edges of a high-degree node are spread
across many tasks. Once the remaining edges fit in one chunk, a single task processes them.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treeline.operators.combine import null_safe_join
from treeline.sources.scratch import materialize

CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Label each `node` of an undirected graph with a representative node of its `component`.

    `edges` must have non-null `source` and `target` columns of the same type, and may contain
    duplicates and self-loops. Each task holds at most roughly `chunk_edges` edges in memory.
    """
    levels = []
    edges = materialize(edges.select("source", "target").distinct())
    num_edges = edges.count()
    for seed in count():
        fits_in_one_chunk = num_edges <= chunk_edges
        partitioned = (
            edges.coalesce(1)
            if fits_in_one_chunk
            else edges.repartitionByRange("source", "target")
        )
        roots = _find_local_roots(partitioned.distinct(), chunk_edges, seed)
        # A node has one row per chunk it appears in, so even high-degree nodes have small windows.
        node_window = Window.partitionBy("node").orderBy("root")
        merged = materialize(
            roots.withColumn("component", F.first("root").over(node_window)).withColumn(
                "is_first", F.row_number().over(node_window) == 1
            )
        )
        levels.append(merged.filter("is_first").select("node", "component"))
        edges = merged.filter(F.col("root") != F.col("component")).select(
            F.col("component").alias("source"), F.col("root").alias("target")
        )
        if not (num_edges := edges.count()):
            break

    labels = levels.pop()
    for fine_labels in reversed(levels):
        coarse_labels = labels.toDF("component", "merged_into")
        labels = null_safe_join(
            fine_labels, coarse_labels, ["component"], "left"
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return labels


def _find_local_roots(edges: DataFrame, chunk_edges: int, seed: int) -> DataFrame:
    node_type = edges.schema["source"].dataType
    return edges.sortWithinPartitions("source", "target").mapInArrow(
        partial(_merge_chunks, chunk_edges=chunk_edges, seed=seed),
        StructType().add("node", node_type).add("root", node_type),
    )


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], chunk_edges: int, seed: int
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(b.num_rows for b in chunk) >= chunk_edges:
            yield _find_chunk_roots(chunk, seed)
            chunk = []
    if chunk:
        yield _find_chunk_roots(chunk, seed)


def _find_chunk_roots(chunk: list[pa.RecordBatch], seed: int) -> pa.RecordBatch:
    """Map each node in a chunk of edges to the root of its component within that chunk."""
    endpoints = pa.concat_arrays(
        [batch.column(side) for side in (0, 1) for batch in chunk]
    )
    encoded = endpoints.dictionary_encode()
    nodes = encoded.dictionary

    # Choose roots by random rank, so that no ordering of node IDs can stall the contraction.
    rank = np.random.default_rng(seed).permutation(len(nodes))
    edges = rank[encoded.indices.to_numpy()].reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(np.argsort(rank)[parent[rank]])}
    )
