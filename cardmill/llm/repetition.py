"""Repetition-based quality filters that detect repeated spans in a document using a word-level suffix array."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from cardmill.llm.arrays import is_run_start, binary_array, split_by_group, union_spans
from cardmill.llm.texts import SPACED, Words, with_text_columns

SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_long_repeat_words long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to pass the repetition filter. All lengths are in words."""

    min_words: int = 50
    max_repeat_percent: int = 50
    long_repeat: int = 10
    max_long_repeat_percent: int = 30
    max_longest_repeat: int = 200


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and filter flags to each document. Does not shuffle.

    Words are split on ASCII whitespace and compared exactly. Adds the following columns:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` and ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line).
    - ``n_repeat_words``: words covered by any occurrence, including the first, of a repeat of at least three words.
    - ``n_long_repeat_words`` and ``repeat_spans`` (word indices, end exclusive): the same for repeats of at least
      ``rules.long_repeat`` words.
    - ``longest_repeat``: length of the longest repeat. For all repeat metrics, occurrences may overlap.
    - ``base_failed``: the document is too short or has too many words in short repeats.
    - ``kept``: the document passes the base checks and both long-repeat thresholds. A value equal to any threshold
      passes.

    Rows are evaluated independently, including duplicates. Null or empty text scores zero on every metric and fails.
    """
    metrics_df = with_text_columns(
        docs, partial(_compute_metrics, long_repeat=rules.long_repeat), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    exceeds_ratio = (
        100 * col("n_long_repeat_words") > rules.max_long_repeat_percent * n_words
    )
    exceeds_length = col("longest_repeat") > rules.max_longest_repeat
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_ratio | exceeds_length),
        }
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass ``judge_repetition``, preserving the input columns."""
    flagged_df = judge_repetition(docs.select("text", struct("*").alias("row")), rules)
    return flagged_df.where("kept").select("row.*")


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of each suffix with the next.

    The last symbol must be unique. Prefix doubling sorts by 1, 2, 4, ... symbols, re-sorting only the suffixes that
    are still tied. The ranks from each pass are then used to compute the LCP lengths by binary lifting.
    """
    order = np.arange(len(symbols))
    rank = np.zeros(len(symbols), dtype=np.int32)
    tied, keys, ranks = order.copy(), symbols, []
    while len(tied):
        by_key = np.argsort(keys)
        order[tied] = order[tied[by_key]]
        is_group_start = is_run_start(keys[by_key])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[order[tied]].astype(np.int64) << 32
            | rank[order[tied] + 2 ** len(ranks)]
        )
        ranks.append(rank.copy())

    lcp = np.zeros(len(symbols), dtype=np.int64)
    match_indices = np.flatnonzero(~is_run_start(symbols[order])[1:])
    left_pos = order[match_indices]
    right_pos = order[match_indices + 1]
    for level, rank in reversed(list(enumerate(ranks))):
        step = (rank[left_pos] == rank[right_pos]) * 2**level
        left_pos += step
        right_pos += step
    lcp[match_indices] = left_pos - order[match_indices]
    return order, lcp


def maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeat occurrences that are not contained in a longer repeat.

    The longest repeat starting at a position is the larger of that suffix's LCPs with its two neighbours in the suffix
    array. It extends to the left, and so is not maximal, if the previous text position starts a longer repeat.
    """
    order, lcp = suffix_array(symbols)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[order] = np.maximum(lcp, np.roll(lcp, 1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, repeat_lengths[starts]


def _symbols(words: Words) -> np.ndarray:
    """Encode words as integers that match only within the same text, appending a unique sentinel to each text."""
    joined, offsets = words.joined
    word_ids = (
        binary_array(joined, np.diff(offsets)).dictionary_encode().indices.to_numpy()
    )
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts + 1)
    return text_indices << 32 | np.insert(word_ids + 1, words.first[1:], 0)


def _compute_metrics(texts: Sequence[bytes], long_repeat: int) -> Iterator[tuple]:
    words = Words(texts, SPACED)
    symbols = _symbols(words)
    starts, lengths = maximal_repeats(symbols)
    max_lengths = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(max_lengths, symbols[starts] >> 32, lengths)

    def get_repeat_spans(min_length: int) -> list[list[tuple[int, int]]]:
        mask = lengths >= min_length
        span_starts, span_ends = union_spans(starts[mask], (starts + lengths)[mask])
        text_indices = symbols[span_starts] >> 32
        text_offsets = words.first[text_indices] + text_indices
        spans = zip(
            (span_starts - text_offsets).tolist(),
            (span_ends - text_offsets).tolist(),
            strict=True,
        )
        return split_by_group(text_indices, list(spans), len(texts))

    columns = (
        texts,
        words.counts,
        max_lengths,
        get_repeat_spans(SHORT_REPEAT_WORDS),
        get_repeat_spans(long_repeat),
    )
    for text, n_words, longest_repeat, short_spans, long_spans in zip(
        *columns, strict=True
    ):
        lines = [line for line in text.split(b"\n") if line.strip()]
        yield (
            n_words,
            len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            sum(end - start for start, end in short_spans),
            sum(end - start for start, end in long_spans),
            longest_repeat,
            long_spans,
        )
