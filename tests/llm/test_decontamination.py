import hashlib
import re

import numpy as np

from cardmill.llm.decontamination import PatternSet, ShiftTable, find_contamination
from cardmill.llm.reports import contamination_report, read_benchmark
from cardmill.llm.texts import SPACED, Words
from tests.llm.corpus import collect_by_id, create_documents_df, mixed_corpus, prose
from tests.support import assert_same_rows


def tokenize_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_contamination(doc_id: int, text: str | None, items: list[tuple]) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        length = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        }
        for start in range(len(words) if length else 0):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    ids = sorted(map(str, matched_ids - {None}))
    digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
    return (
        doc_id,
        len(words),
        len(hit_positions),
        len(ids),
        digest,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def create_items_df(spark, texts):
    return create_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_report_matches_brute_force(spark, corpus_dir, benchmark_items):
    expected = [
        reference_contamination(doc_id, text, benchmark_items)
        for doc_id, text in mixed_corpus().items()
    ]
    assert {(row[2] > 0, row[-1]) for row in expected} == {
        (False, False),
        (True, False),
        (True, True),
    }
    assert_same_rows(contamination_report(spark, corpus_dir), expected)


def test_result_is_independent_of_benchmark_block_size(
    spark, corpus_dir, like_a_cluster
):
    rows = [
        *mixed_corpus().items(),
        (None, "ha ha ha"),
        (None, "ha ha ha"),
        (None, "one"),
        (None, None),
    ]
    docs = create_documents_df(spark, rows)
    benchmark = read_benchmark(spark, corpus_dir)
    assert_same_rows(
        find_contamination(docs, benchmark, block_bytes=4000),
        find_contamination(docs, benchmark),
    )


def test_matches_never_cross_documents_and_threshold_is_exact(spark):
    texts = {
        1: "x alpha",
        2: "beta y",
        3: "alpha beta " + "z " * 38,
        4: "alpha beta " + "z " * 39,
    }
    docs = create_documents_df(spark, texts).coalesce(1)
    result = collect_by_id(
        find_contamination(docs, create_items_df(spark, {1: "Alpha, beta"}))
    )
    actual = [
        (result[doc_id]["n_hit"], result[doc_id]["contaminated"]) for doc_id in texts
    ]
    assert actual == [(0, False), (0, False), (2, True), (2, False)]
    assert not any(
        row.n_hit
        for row in find_contamination(docs, create_items_df(spark, {})).collect()
    )


def test_distinguishes_words_with_same_prefix_and_suffix(spark):
    word_a, word_b = (f"abcdefgh{middle}stuvwxyz" for middle in "12")
    result = collect_by_id(
        find_contamination(
            create_documents_df(spark, {1: word_a, 2: word_b}),
            create_items_df(spark, {1: word_a}),
        )
    )
    assert (result[1]["n_hit"], result[2]["n_hit"]) == (1, 0)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words, idx=slice(None): np.ones_like(words.starts[idx], np.uint64),
    )
    patterns = PatternSet(
        [b"a b c", *[b"b c"] * 20], [str(i) for i in range(21)], window_words=2
    )
    matches = sorted(patterns.occurrences(Words([b"a c a b c", b"b c"], SPACED)))
    assert [(*span, len(items)) for *span, items in matches] == [
        (0, 2, 4, 1),
        (0, 3, 5, 21),
        (1, 0, 2, 21),
    ]


def test_matches_every_ngram_of_long_item(spark):
    words = [f"w{i}" for i in range(2061)]
    docs = create_documents_df(
        spark, {start: " ".join(words[start : start + 13]) for start in range(2050)}
    )
    result = collect_by_id(
        find_contamination(docs, create_items_df(spark, {1: " ".join(words)}))
    )
    assert [result[start]["n_hit"] for start in range(2050)] == [13] * 2049 + [0]


def test_shift_table_skips_most_words():
    class WordsSpy(Words):
        n_read = 0

        def hashes(self, idx):
            self.n_read += idx.size
            return super().hashes(idx)

    patterns = (
        Words([prose(i, 13).encode() for i in range(200)], SPACED)
        .hashes()
        .reshape(-1, 13)
    )
    words = WordsSpy([prose("text", 20_000).encode()], SPACED)
    ShiftTable(patterns, np.arange(200)).candidates(words)
    assert words.n_read < len(words) / 4
