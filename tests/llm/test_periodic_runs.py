from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmill.llm.grammars import Grammar
from cardmill.llm.periodic_runs import (
    RunLimits,
    _BoundarySearch,
    collapse_runs,
    find_runs,
)
from cardmill.llm.reports import run_report
from tests.llm.corpus import collect_by_id, create_documents_df, mixed_corpus, prose

# Strategy for sequences with recursively nested repeats.
NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda children: st.lists(st.tuples(children, st.integers(1, 7)), max_size=3).map(
        lambda repeats: [word for block, count in repeats for word in block * count][
            :600
        ]
    ),
)


def reference_runs(
    words: list, limits: RunLimits = RunLimits()
) -> list[tuple[int, int, int]]:
    """Find runs by brute force over all periods, keeping the smallest period for each span."""
    ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(ids) // limits.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(ids[:-period] == ids[period:], prepend=False, append=False)
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(
                limits.min_words, limits.min_repeats * period
            ):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def expected_report(doc_id: int, text: str | None) -> dict:
    words = (text or "").encode().split()
    runs = reference_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    start, length, period = max(runs, key=lambda run: run[1], default=[None] * 3)
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": 1000 * length // period if runs else None,
        "runs_sha256": sha256(
            b"".join(b"%d,%d,%d\n" % run for run in runs)
        ).hexdigest(),
        "collapsed_sha256": sha256(
            b" ".join(word for i, word in enumerate(words) if i not in dropped)
        ).hexdigest(),
    }


def collect_runs(*texts: list[int], limits: RunLimits = RunLimits()) -> list[tuple]:
    word_ids = np.array([word for text in texts for word in text], np.int32)
    return list(
        zip(
            *find_runs(word_ids, np.array([len(text) for text in texts]), limits),
            strict=True,
        )
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(NESTED_REPEATS, min_size=1, max_size=3),
    st.integers(1, 12),
    st.integers(3, 5),
)
def test_runs_match_brute_force_and_never_cross_documents(
    texts, min_words, min_repeats
):
    limits, expected, offset = RunLimits(min_words, min_repeats), [], 0
    for text in texts:
        expected += [
            (offset + start, *rest) for start, *rest in reference_runs(text, limits)
        ]
        offset += len(text)
    assert collect_runs(*texts, limits=limits) == expected


@settings(max_examples=200, deadline=None)
@given(NESTED_REPEATS)
def test_grammar_rules_expand_consistently_and_leave_no_repeated_pairs(text):
    grammar, symbols = Grammar(np.array(text, np.int32), np.array([len(text)])), dict(
        enumerate(text)
    )
    for rules in grammar.replace_repeated_pairs():
        assert (rules.n_uses >= 2).all()
        for left_length, positions in zip(
            rules.left_lengths,
            np.split(rules.uses, rules.n_uses.cumsum()),
            strict=False,
        ):
            pairs = {
                pos: (symbols[pos], symbols.pop(pos + left_length)) for pos in positions
            }
            assert len(set(pairs.values())) == 1
            symbols |= pairs
    first_seen = {}
    for i, pair in enumerate(pairwise(symbols.values())):
        assert i - first_seen.setdefault(pair, i) <= 1
    assert sum(len(rules.uses) for rules in grammar.join_the_rest()) == max(
        len(symbols) - 1, 0
    )


def test_recurring_run_is_searched_once():
    text = np.array(
        [word for i in range(500) for word in [*[0, 1] * 4, 2 + i]], np.int32
    )
    search = _BoundarySearch(text, RunLimits())
    grammar = Grammar(text, np.array([len(text)]))
    assert sum(len(list(search.crossing_runs(rules))) for rules in grammar.rules()) == 1
    assert Counter(run[1:] for run in collect_runs(text)) == {(8, 2): 500}


def test_hash_collisions_do_not_cause_false_runs():
    # A Thue-Morse block and its complement have the same polynomial hash modulo a power of two.
    block = [i.bit_count() % 2 for i in range(2048)]
    text = [word ^ flip for flip in (0, 1, 1, 0, 1, 0, 0, 1) for word in block]
    assert collect_runs(text) == [] and collect_runs(block * 4) == [(0, 8192, 2048)]


def test_detects_long_runs_in_full():
    assert collect_runs([7] * 1_000_000) == [(0, 1_000_000, 1)]
    assert collect_runs([*range(100_000)] * 4 + [0, 1, 5]) == [(0, 400_002, 100_000)]


def test_collapses_nested_and_overlapping_runs(spark):
    text = "Go " + "no no\tno no no no yes\n" * 4 + "Stop stop stop stop stop stop"
    row = collapse_runs(create_documents_df(spark, {1: text})).first()
    assert row.runs == [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)]
    assert (row.n_words, row.n_dropped, row.collapsed_text) == (
        35,
        26,
        "Go no yes Stop stop stop stop stop stop",
    )


def test_report_matches_brute_force(spark):
    texts = mixed_corpus() | {
        1000: f"{'a ' * 8}b {'c d ' * 4}",
        1001: f"{prose(1, 30)} {(prose(2, 211) + ' ') * 5}{prose(2, 40)}",
        1002: "\x00 " * 6 + "\x00\x00",
    }
    expected = {doc_id: expected_report(doc_id, text) for doc_id, text in texts.items()}
    assert (
        collect_by_id(run_report(create_documents_df(spark, texts).repartition(3)))
        == expected
    )


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three times"):
        RunLimits(min_repeats=2)
