"""Detect and collapse periodic runs: spans in which a sequence of words repeats consecutively.

Each text is compressed into a grammar. Every run lies within a lowest nonterminal and crosses the boundary between its
two children. Each nonterminal is therefore searched once for runs crossing its boundary. The matches are then mapped
to every occurrence of the nonterminal, and fragments of the same run are merged.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from cardmill.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    split_by_group,
    mix_hashes,
    union_spans_by_group,
    segment_sums,
    union_spans,
    expand_ranges,
)
from cardmill.llm.grammars import Grammar, Rules
from cardmill.llm.texts import SPACED, Words, with_text_columns

_RUNS_SCHEMA = """
    n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long, collapsed_text string"""
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RunLimits:
    """Detection thresholds: a run must span at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("a run must hold its period at least three times")

    def least_length(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)


def collapse_runs(docs: DataFrame, limits: RunLimits = RunLimits()) -> DataFrame:
    """Add each text's ``runs`` and its ``collapsed_text``, in which every run is reduced to a single period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a span of words whose smallest
    ``period`` does not extend to either adjacent word. Runs may overlap or be nested, and are sorted by ``start`` and
    then by period. A word is dropped if it falls after the first period of any run containing it; the remaining words
    are joined with single spaces. ``n_words`` and ``n_dropped`` are the total and dropped word counts.

    Rows are processed independently, including duplicates, with no shuffle. A null or empty text has no runs and
    collapses to an empty string. Periods of any length are detected. Empty input produces an empty result.
    """
    return with_text_columns(docs, partial(_collapse_runs, limits=limits), _RUNS_SCHEMA)


def find_runs(
    word_ids: np.ndarray, counts: np.ndarray, limits: RunLimits
) -> tuple[np.ndarray, ...]:
    """Return the starts, lengths and periods of all runs in concatenated texts with the given word ``counts``."""
    search = _BoundarySearch(word_ids, limits)
    fragments = [np.empty((3, 0), np.int64)]
    for rules in Grammar(word_ids, counts).rules():
        if crossing_runs := list(search.crossing_runs(rules)):
            rule_ids, periods, starts, ends = np.array(crossing_runs).T
            n_uses = rules.n_uses[rule_ids]
            occurrences = np.repeat([periods, starts, ends - periods], n_uses, axis=1)
            occurrences[1:] += rules.uses[
                expand_ranges(lengths_to_offsets(rules.n_uses)[rule_ids], n_uses)
            ]
            fragments.append(occurrences)
    # With the last period trimmed, fragments of one run touch or overlap, but distinct runs of equal period do not.
    periods, starts, ends = union_spans_by_group(*np.hstack(fragments))
    order = np.lexsort([periods, starts])
    return starts[order], (ends + periods - starts)[order], periods[order]


class _BoundarySearch:
    """Finds runs crossing a nonterminal's boundary by filtering with rolling hashes, then comparing words exactly."""

    def __init__(self, word_ids: np.ndarray, limits: RunLimits):
        self._word_ids, self._limits = word_ids, limits
        self._powers = np.cumulative_prod(
            np.full(len(word_ids), _HASH_BASE), include_initial=True
        )
        self._sums = np.cumulative_sum(
            mix_hashes(word_ids.astype(np.uint64)) * self._powers[:-1],
            include_initial=True,
        )

    def crossing_runs(self, rules: Rules) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(rule_id, period, start, end)`` per run, with offsets relative to the nonterminal's expansion."""
        rule_offsets = rules.first_uses
        rule_ids, periods, anchors = self._candidates(rules, rule_offsets)
        for group_start, group_end in pairwise(
            [*np.flatnonzero(is_run_start(rule_ids)), len(rule_ids)]
        ):
            rule_id = rule_ids[group_start]
            expansion = self._word_ids[rule_offsets[rule_id] :][
                : rules.lengths[rule_id]
            ]
            for period, start, stop in _find_periodic_spans(
                expansion,
                periods[group_start:group_end],
                anchors[group_start:group_end],
            ):
                if start < rules.left_lengths[
                    rule_id
                ] < stop and stop - start >= self._limits.least_length(period):
                    yield rule_id, period, start, stop

    def _candidates(self, rules: Rules, rule_offsets: np.ndarray) -> np.ndarray:
        """Return the rule ids, periods and anchor offsets that pass the hash check, sorted in that order.

        A run that crosses a boundary has at least half its minimum length immediately before or after the boundary.
        """
        n_periods = (
            rules.lengths
            // self._limits.min_repeats
            * (rules.lengths >= self._limits.min_words)
        )
        rule_ids = np.repeat(np.arange(len(rule_offsets)), n_periods)
        periods = expand_ranges(np.ones_like(n_periods), n_periods)
        half_lengths = (self._limits.least_length(periods) + 1) // 2
        boundaries = rules.left_lengths[rule_ids]
        matches = []
        for anchors in (boundaries - half_lengths, boundaries):
            valid = np.flatnonzero(
                (anchors >= 0) & (anchors + half_lengths <= rules.lengths[rule_ids])
            )
            valid = valid[
                self._seems_periodic(
                    rule_offsets[rule_ids[valid]] + anchors[valid],
                    half_lengths[valid],
                    periods[valid],
                )
            ]
            matches.append([rule_ids[valid], periods[valid], anchors[valid]])
        candidates = np.hstack(matches)
        return candidates[:, np.lexsort(candidates[::-1])]

    def _seems_periodic(
        self, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray
    ) -> np.ndarray:
        prefix_hashes, ends = self._sums, starts + lengths
        return (prefix_hashes[ends - periods] - prefix_hashes[starts]) * self._powers[
            periods
        ] == prefix_hashes[ends] - prefix_hashes[starts + periods]


def _find_periodic_spans(
    word_ids: np.ndarray, periods: np.ndarray, anchors: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield the maximal span around each anchor for ascending periods, skipping those already covered by a divisor."""
    while len(periods):
        period, anchor = periods[0], anchors[0]
        mismatches = np.flatnonzero(word_ids[:-period] != word_ids[period:])
        n_before = np.searchsorted(mismatches, anchor)
        start = mismatches[n_before - 1] + 1 if n_before else 0
        end = (
            mismatches[n_before] + period
            if n_before < len(mismatches)
            else len(word_ids)
        )
        yield period, start, end
        is_pending = (
            (periods % period != 0) | (anchors < start) | (anchors + periods > end)
        )
        periods = periods[is_pending]
        anchors = anchors[is_pending]


def _collapse_runs(texts: Sequence[bytes], limits: RunLimits) -> Iterator[tuple]:
    words = Words(texts, SPACED)
    starts, lengths, periods = find_runs(words.ids(), words.counts, limits)
    text_indices = words.text_of(starts)
    runs = np.column_stack(
        [starts - words.first[text_indices], lengths, periods]
    ).tolist()

    drop_starts, drop_ends = union_spans(starts + periods, starts + lengths)
    is_kept, (joined, word_bounds) = np.ones(len(words), bool), words.joined
    is_kept[expand_ranges(drop_starts, drop_ends - drop_starts)] = False
    kept_bytes = np.frombuffer(joined, np.uint8)[
        np.repeat(is_kept, np.diff(word_bounds))
    ].tobytes()
    text_bounds = lengths_to_offsets(np.diff(word_bounds) * is_kept)[
        words.first
    ].tolist()
    collapsed = [
        kept_bytes[start:end][:-1].decode(errors="replace")
        for start, end in pairwise(text_bounds)
    ]
    runs_by_text = split_by_group(text_indices, list(map(tuple, runs)), len(texts))
    return zip(
        words.counts,
        runs_by_text,
        segment_sums(~is_kept, words.counts),
        collapsed,
        strict=True,
    )
