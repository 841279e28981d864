"""Cluster near-duplicate documents using 64-bit SimHash fingerprints and binary trie self-joins."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cardmill.llm.arrays import is_run_start, expand_ranges
from cardmill.llm.texts import SPACED_LOWER, Words, deduplicate_by_id, with_text_columns
from cardmill.operators.components import EDGES_PER_CHUNK, connected_components
from cardmill.operators.grouping import join_lookup
from cardmill.workspace import scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
TRIE_SIZE = 2**15
SEED = 42

_SHINGLES_PER_STEP = 2**18
_NODE_PAIRS_PER_STEP = 2**14
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a long with each bit set if it is set in more than half of the text's shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are space-joined, hashed with XXH64 and weighted
    by frequency. Text shorter than ``shingle_words`` forms a single shingle, and text with no words hashes to zero.
    """
    return with_text_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    trie_size: int = TRIE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, so texts with no words
    also form a cluster. Fingerprints are deduplicated before comparison, which makes exact duplicates cheap. Rows with
    a null id are connected like any other, and a cluster with only null ids gets a null ``component_id``.
    """
    fingerprints_df = scratch_table(
        with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("component_id")
    )
    edges_df = scratch_table(find_close_pairs(distinct_df, max_distance, trie_size))
    # There are far fewer edges than fingerprints. Coalesce them into full chunks to minimise the number of passes.
    labels_df = connected_components(
        edges_df.coalesce(edges_df.count() // EDGES_PER_CHUNK + 1)
    )
    connected_df = distinct_df.join(labels_df, col("fingerprint") == col("node"))
    min_ids_df = connected_df.groupBy("component").agg(
        F.min("component_id").alias("component_id")
    )
    nodes_df = join_lookup(labels_df, min_ids_df, ["component"]).select(
        "node", "component_id"
    )
    clusters_df = (
        distinct_df.union(nodes_df)
        .groupBy("fingerprint")
        .agg(F.min("component_id").alias("component_id"))
    )
    return join_lookup(fingerprints_df, clusters_df, ["fingerprint"])


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Deduplicate each cluster to a single row with the minimum id. Rows with a null id pass through unchanged."""
    docs = deduplicate_by_id(docs)
    clusters_df = group_near_duplicates(docs, **options)
    duplicates_df = clusters_df.where(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return docs.join(
        duplicates_df, docs["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def find_close_pairs(
    df: DataFrame, max_distance: int = MAX_DISTANCE, trie_size: int = TRIE_SIZE
) -> DataFrame:
    """Return every pair ``(a, b)`` of fingerprints within Hamming distance ``max_distance``, at least once.

    Input ``fingerprint`` values must be distinct. When the bits are split into ``max_distance + 2`` blocks, matching
    fingerprints agree on at least two. For each pair of blocks, fingerprints are therefore partitioned into subtries
    by those bits, and each subtrie is self-joined. Subtries with more than ``trie_size`` fingerprints are recursively
    partitioned by their remaining bits.
    """
    if not 0 <= max_distance < trie_size.bit_length() - 1:
        raise ValueError(
            "max_distance must not be negative, and trie_size must be at least 2 ** (max_distance + 1)"
        )

    def assign_tries(rows: DataFrame, masks: Column) -> DataFrame:
        exploded_df = rows.select("fingerprint", explode(masks).alias("mask"))
        return exploded_df.withColumn(
            "root", col("fingerprint").bitwiseAND(col("mask"))
        )

    def get_child_masks(mask: int) -> Column:
        return array(
            *(lit(child).cast("long") for child in _refine_mask(mask, max_distance))
        )

    keys = ["mask", "root"]
    final_dfs = []
    pending_df = assign_tries(df, get_child_masks(0))
    n_assigned = 0
    while True:
        sizes_df = pending_df.groupBy(*keys).count()
        stats = (
            sizes_df.groupBy("mask")
            .agg(F.max("count").alias("largest"), F.sum("count").alias("total"))
            .collect()
        )
        n_assigned += sum(row.total for row in stats)
        if not (masks := [row.mask for row in stats if row.largest > trie_size]):
            break
        skewed_df = scratch_table(sizes_df.where(col("count") > trie_size))
        final_dfs.append(join_lookup(pending_df, skewed_df, keys, "left_anti"))
        children = coalesce(
            *(when(col("mask") == mask, get_child_masks(mask)) for mask in masks)
        )
        pending_df = scratch_table(
            assign_tries(
                join_lookup(pending_df, skewed_df, keys, "left_semi"), children
            ).distinct()
        )

    n_buckets = max(
        ceil(n_assigned / trie_size), df.sparkSession.sparkContext.defaultParallelism
    )
    bucketed_df = reduce(DataFrame.union, final_dfs, pending_df).withColumn(
        "forest", pmod(xxhash64(*keys), lit(n_buckets))
    )

    def self_join_bucket(bucket: pa.Table) -> pa.Table:
        values, masks, roots = (
            bucket[name].to_numpy() for name in ("fingerprint", *keys)
        )
        order = np.lexsort([values.view(np.uint64), roots, masks])
        values = values[order]
        starts = np.flatnonzero(is_run_start(masks[order], roots[order]))
        index_pairs = np.hstack(
            [np.empty((2, 0), np.int32), *trie_self_join(values, starts, max_distance)]
        )
        return pa.table({"a": values[index_pairs[0]], "b": values[index_pairs[1]]})

    return bucketed_df.groupBy("forest").applyInArrow(
        self_join_bucket, "a long, b long"
    )


def trie_self_join(
    values: np.ndarray, starts: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of values in the same trie within Hamming distance ``max_distance``, as two-row arrays.

    ``starts`` holds each trie's start offset, and a trie's values must be distinct and sorted as unsigned integers.
    A node is then an index range, whose children are the subranges with 0 and 1 in the next bit. Node pairs are
    traversed together, adding one to their distance per differing bit, and are pruned beyond ``max_distance``.
    """
    prefix_sums = np.zeros((64, len(values) + 1), dtype=np.int32)
    for bit in range(64):
        np.cumsum(values >> bit & 1, out=prefix_sums[bit, 1:])
    ends = np.append(starts[1:], len(values))
    stack = [
        (
            63,
            np.array([starts, ends, starts, ends, np.zeros_like(ends)], dtype=np.int32),
        )
    ]
    while stack:
        bit, (low_a, high_a, low_b, high_b, distances) = stack.pop()
        middle_a = high_a - (prefix_sums[bit, high_a] - prefix_sums[bit, low_a])
        middle_b = high_b - (prefix_sums[bit, high_b] - prefix_sums[bit, low_b])
        pairs = np.hstack(
            [
                [*child_a, *child_b, distances + (bit_a != bit_b)]
                for bit_a, child_a in enumerate([(low_a, middle_a), (middle_a, high_a)])
                for bit_b, child_b in enumerate([(low_b, middle_b), (middle_b, high_b)])
            ]
        )
        low_a, high_a, low_b, high_b, distances = pairs
        # The last condition drops symmetric duplicates and single leaves paired with themselves.
        pairs = pairs[
            :,
            (distances <= max_distance)
            & (low_a < high_a)
            & (low_b < high_b)
            & (low_a < high_b - 1),
        ]
        if bit == 0:
            yield pairs[[0, 2]]
        else:
            batch_starts = range(0, pairs.shape[1], _NODE_PAIRS_PER_STEP)
            stack += [
                (bit - 1, pairs[:, start : start + _NODE_PAIRS_PER_STEP])
                for start in batch_starts
            ]


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Split the mask's unset bits into blocks and return the mask extended by each block pair, as signed int64s."""
    unset_bits = [
        value
        for value in [*(2**bit for bit in range(63)), -(2**63)]
        if not mask & value
    ]
    blocks = [
        sum(unset_bits[block_idx :: max_distance + 2])
        for block_idx in range(max_distance + 2)
    ]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _compute_fingerprints(
    texts: Sequence[bytes], shingle_words: int
) -> Iterable[tuple]:
    words = Words(texts, SPACED_LOWER)
    lengths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - lengths + 1
    all_starts = expand_ranges(words.first[:-1], counts)
    all_text_indices = np.repeat(np.arange(len(texts)), counts)
    bit_counts = np.zeros((len(texts), 8, 8), dtype=np.int64)
    for offset in range(0, len(all_starts), _SHINGLES_PER_STEP):
        starts, text_indices = (
            column[offset : offset + _SHINGLES_PER_STEP]
            for column in (all_starts, all_text_indices)
        )
        shingles = words.phrases(starts, lengths[text_indices])
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                text_indices * 256 + values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_idx] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, 64) > counts[:, None]
    return zip(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel().tolist()
    )
