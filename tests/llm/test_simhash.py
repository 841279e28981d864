import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from cardmill.llm.reports import near_duplicate_report
from cardmill.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    trie_self_join,
    with_fingerprint,
)
from tests.llm.corpus import create_documents_df, mixed_corpus, prose
from tests.support import assert_same_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def generate_clustered_values(n_values: int) -> list[int]:
    rng = random.Random(3)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(set(values)) < n_values:
        values.append(rng.choice(values) ^ 1 << rng.randrange(64))
    return sorted(set(values))


def reference_pairs(values: list[int], max_distance: int) -> set[tuple[int, int]]:
    return {
        (left, right)
        for left, right in combinations(values, 2)
        if (left ^ right).bit_count() <= max_distance
    }


def test_near_duplicate_report_matches_brute_force(spark, corpus_dir, like_a_cluster):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in mixed_corpus().items()
    }
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            groups |= dict.fromkeys(
                groups[left] | groups[right], groups[left] | groups[right]
            )
    assert any(
        fingerprints[doc_id] != fingerprints[min(group)]
        for doc_id, group in groups.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for doc_id, group in groups.items()
    ]
    assert_same_rows(near_duplicate_report(spark, corpus_dir), expected)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs_df = with_fingerprint(create_documents_df(spark, {1: " Été\tAU\n lac"}))
    assert docs_df.select(col("fingerprint") == xxhash64(lit("Été au lac"))).first()[0]


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_trie_join_finds_each_close_pair_once(distance):
    values = generate_clustered_values(600)
    pair_batches = trie_self_join(
        np.array(values, np.uint64).view(np.int64), np.array([0]), distance
    )
    pairs = [
        (values[left], values[right])
        for batch in pair_batches
        for left, right in batch.T
    ]
    assert sorted(pairs) == sorted(reference_pairs(values, distance))


@pytest.mark.parametrize(("distance", "trie_size"), [(2, 16), (3, 4096)])
def test_splitting_oversized_subtries_preserves_all_pairs(
    spark, like_a_cluster, distance, trie_size
):
    values = generate_clustered_values(1200)
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": np.array(values, np.uint64).view(np.int64)})
    )
    pairs = {
        (a % 2**64, b % 2**64)
        for a, b in find_close_pairs(fingerprints_df, distance, trie_size)
        .distinct()
        .collect()
    }
    assert pairs == reference_pairs(values, distance)


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text, other_text = prose(1, 300), prose(2, 300)
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (4, text.replace(" ", "\n")),
        (7, other_text),
        (None, text),
        (8, ""),
        (9, None),
    ]
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, rows)),
        [(3, text), (7, other_text), (None, text), (8, "")],
    )
