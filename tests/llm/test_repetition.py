import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cardmill.llm.repetition import RepetitionRules, judge_repetition, suffix_array
from cardmill.llm.reports import repetition_report
from tests.llm.corpus import collect_by_id, create_documents_df, mixed_corpus
from tests.support import assert_same_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def count_repeated_words(words: list[str], length: int) -> int:
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(length)
        }
    )


def reference_metrics(doc_id: int, text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    longest_repeat = 0
    while count_repeated_words(words, longest_repeat + 1):
        longest_repeat += 1
    n_dup_3gram_words = count_repeated_words(words, 3)
    n_dup_10gram_words = count_repeated_words(words, 10)
    base_failed = len(words) < 50 or 2 * n_dup_3gram_words > len(words)
    passes_filter = (
        not base_failed
        and 10 * n_dup_10gram_words <= 3 * len(words)
        and longest_repeat <= 200
    )
    counts = (
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        len(words),
        *counts,
        n_dup_3gram_words,
        base_failed,
        passes_filter,
        n_dup_10gram_words,
        longest_repeat,
    )


def make_numbered_words(prefix: str, n_words: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(n_words))


@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_and_lcp_match_naive_sort(symbols):
    symbols = [*symbols, 0]
    suffix_starts, lcp = suffix_array(np.array(symbols))
    assert list(suffix_starts) == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    adjacent_pairs = zip(suffix_starts, suffix_starts[1:], strict=False)
    assert list(lcp[:-1]) == [
        len(commonprefix([symbols[left:], symbols[right:]]))
        for left, right in adjacent_pairs
    ]


def test_repetition_report_matches_reference_metrics(spark, corpus_dir):
    expected = [
        reference_metrics(doc_id, text or "") for doc_id, text in mixed_corpus().items()
    ]
    assert_same_rows(repetition_report(spark, corpus_dir), expected)


def test_repetition_threshold_boundaries(spark):
    def make_text_with_repeat(length: int, n_filler_words: int) -> str:
        return f"{make_numbered_words('r', length)} {make_numbered_words('w', n_filler_words)} {make_numbered_words('r', length)}"

    texts = [
        make_text_with_repeat(15, 70),
        make_text_with_repeat(15, 69),
        make_text_with_repeat(200, 2000),
        make_text_with_repeat(201, 2000),
    ]
    results = collect_by_id(
        judge_repetition(
            create_documents_df(
                spark,
                enumerate(
                    [*texts, make_numbered_words("w", 50), make_numbered_words("w", 49)]
                ),
            )
        )
    )
    assert [results[doc_id]["kept"] for doc_id in range(6)] == [
        True,
        False,
        True,
        False,
        True,
        False,
    ]
    assert [results[doc_id]["base_failed"] for doc_id in range(6)] == [False] * 5 + [
        True
    ]
    assert results[0]["repeat_spans"] == [
        {"start": 0, "end": 15},
        {"start": 85, "end": 100},
    ]


def test_handles_long_run_of_identical_words(spark):
    row = (
        judge_repetition(
            create_documents_df(spark, {1: "a " * 600_000}),
            RepetitionRules(min_words=1),
        )
        .drop("text")
        .first()
    )
    assert (row.longest_repeat, row.n_repeat_words, row.kept) == (
        599_999,
        600_000,
        False,
    )
