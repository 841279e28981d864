"""Connected components by iterative graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from cardmill.operators.grouping import join_lookup
from cardmill.workspace import ScratchTable, scratch_table

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Each task contracts its own edges in bounded chunks, so the first iteration does most of the work if related
    edges are co-located. A node with several local roots creates edges between those roots, and the process
    repeats on that much smaller graph. Roots are chosen by hash, which shrinks chains of any length by a constant
    factor per iteration. Range partitioning on (a, b) spreads even a high-degree node's edges across many tasks.
    """
    levels, root_edges_table = [], ScratchTable()
    while True:
        assignments, root_edges = _merge_level(edges, len(levels), edges_per_chunk)
        levels.append(assignments)
        root_edges = root_edges_table.replace(root_edges)
        if root_edges.isEmpty():
            break
        symmetric_edges = root_edges.toDF("a", "b").unionByName(
            root_edges.toDF("b", "a")
        )
        edges = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions("a")

    labels = levels.pop()
    for level_labels in reversed(levels):
        parent_labels = labels.select(
            col("node").alias("component"), col("component").alias("merged")
        )
        joined = join_lookup(level_labels, parent_labels, ["component"], "left")
        labels = joined.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def _merge_level(
    edges: DataFrame, level: int, edges_per_chunk: int
) -> tuple[DataFrame, DataFrame]:
    """Return each node's chosen local root as ``component``, and the edges from its other roots to that root."""

    def node_hash(column: str) -> Column:
        return xxhash64(column, lit(level))

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.select(
        "a", "b", node_hash("a").alias("draw_a"), node_hash("b").alias("draw_b")
    )
    find_roots = partial(_find_local_roots, edges_per_chunk=edges_per_chunk)
    local_roots = scratch_table(
        hashed_edges.mapInArrow(find_roots, f"node {node_type}, root {node_type}")
    )
    assignments = local_roots.groupBy("node").agg(
        min_by("root", struct(node_hash("root"), "root")).alias("component")
    )
    root_edges = join_lookup(local_roots, assignments, ["node"]).where(
        col("root") != col("component")
    )
    return assignments, root_edges.select("root", "component").distinct()


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    chunk, n_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, edges_per_chunk):
            chunk.append(batch.slice(start, edges_per_chunk))
            n_edges += chunk[-1].num_rows
            if n_edges >= edges_per_chunk:
                yield _merge_chunk(pa.Table.from_batches(chunk))
                chunk, n_edges = [], 0
    if chunk:
        yield _merge_chunk(pa.Table.from_batches(chunk))


def _merge_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the node with the lowest hash in its connected component within the chunk."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
    hashes[endpoints.indices.to_numpy()] = np.concatenate(
        [edges["draw_a"].to_numpy(), edges["draw_b"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    a, b = np.split(np.argsort(hash_order)[endpoints.indices.to_numpy()], 2)

    root = np.arange(len(hashes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
