"""Verify candidate duplicate spans by exact comparison with excerpts from earlier documents."""

from collections.abc import Iterator, Sequence
from operator import itemgetter

import numpy as np
import pandas as pd

from cardmill.llm.arrays import expand_ranges
from cardmill.llm.compact_windows import PassageConfig, find_similar_token_spans
from cardmill.llm.texts import SPACED_LOWER, Words, chunks

_get_span_fields = itemgetter("start", "end", "source_id", "source_start", "source_end")
_COMPARED_BYTES = 2**18


def compare_excerpts(
    texts: Sequence[bytes],
    candidates: Sequence[list[dict] | None],
    rules: PassageConfig,
) -> tuple[list[list[tuple]], np.ndarray]:
    """Return the sorted verified passages of each text, and the locations of the shingles missing from an excerpt.

    A candidate has the ``start`` and ``end`` of a span, and the ``source_id``, ``source_start``, ``source_end`` and
    ``excerpt`` to compare it with. A passage has the first five of these fields and its similarity. A shingle's
    location is its text index and start byte.
    """
    passages = [set() for _ in texts]
    inexact_candidates = []
    missing_shingles = [np.empty((2, 0), np.int64)]
    for text_idx, (text, text_candidates) in enumerate(
        zip(texts, candidates, strict=True)
    ):
        for candidate in text_candidates or []:
            if text[candidate["start"] : candidate["end"]] == candidate["excerpt"]:
                passages[text_idx].add((*_get_span_fields(candidate), 1.0))
            else:
                inexact_candidates.append((text_idx, candidate))
    for chunk in chunks(
        inexact_candidates, lambda pair: len(pair[1]["excerpt"]), _COMPARED_BYTES
    ):
        pairs = _CandidatePairs(texts, chunk, rules)
        missing_shingles.append(pairs.lacking_shingles())
        for text_idx, passage in pairs.passages():
            passages[text_idx].add(passage)
    return list(map(sorted, passages)), np.hstack(missing_shingles)


class _CandidatePairs:
    """A batch of candidates with their text indices, tokenized so that each span is directly followed by its excerpt."""

    def __init__(
        self,
        texts: Sequence[bytes],
        candidates: Sequence[tuple[int, dict]],
        rules: PassageConfig,
    ):
        segments, segment_starts = [], []
        for text_idx, candidate in candidates:
            segments += [
                texts[text_idx][candidate["start"] : candidate["end"]],
                candidate["excerpt"],
            ]
            segment_starts += [candidate["start"], candidate["source_start"]]
        words = Words(segments, SPACED_LOWER)
        offsets = np.repeat(segment_starts - words.text_starts[:-1], words.counts)
        self._candidates, self._rules = candidates, rules
        self._starts = words.starts + offsets
        self._ends = words.ends + offsets
        self._firsts = words.first[:-1]
        self._n_shingles = words.counts - rules.shingle_words + 1
        self._shingles = _shingle_ids(
            words,
            np.repeat(np.arange(len(segments)) // 2, words.counts),
            rules.shingle_words,
        )

    def passages(self) -> Iterator[tuple[int, tuple]]:
        starts, stops = (
            bounds.reshape(-1, 2).tolist()
            for bounds in (self._firsts, self._firsts + self._n_shingles)
        )
        for (text_idx, candidate), (target_offset, source_offset), ends in zip(
            self._candidates, starts, stops, strict=True
        ):
            target = self._shingles[target_offset : ends[0]].tolist()
            source = self._shingles[source_offset : ends[1]].tolist()
            for (
                first,
                last,
                source_first,
                source_last,
                similarity,
            ) in find_similar_token_spans(target, source, self._rules):
                source_span = (
                    candidate["source_id"],
                    self._starts[source_offset + source_first],
                    self._ends[source_offset + source_last],
                )
                yield text_idx, (
                    self._starts[target_offset + first],
                    self._ends[target_offset + last],
                    *source_span,
                    similarity,
                )

    def lacking_shingles(self) -> np.ndarray:
        target_positions, source_positions = (
            expand_ranges(self._firsts[side::2], self._n_shingles[side::2])
            for side in (0, 1)
        )
        is_missing = np.ones(len(self._shingles), bool)
        is_missing[self._shingles[source_positions]] = False
        text_indices = np.repeat(
            [text_idx for text_idx, _ in self._candidates], self._n_shingles[::2]
        )
        return np.array([text_indices, self._starts[target_positions]]).compress(
            is_missing[self._shingles[target_positions]], axis=1
        )


def _shingle_ids(words: Words, groups: np.ndarray, length: int) -> np.ndarray:
    """Return an id for the shingle starting at each word. Ids match exactly when both shingle and group are equal."""
    word_ids = words.ids()
    ids = groups[: len(words) - length + 1]
    n_ids = int(groups.max()) + 1
    n_word_ids = int(word_ids.max()) + 1
    for column in np.lib.stride_tricks.sliding_window_view(word_ids, length).T:
        if n_ids * n_word_ids >= 2**63:
            ids, n_ids = pd.factorize(ids)[0], len(ids)
        ids = ids * n_word_ids + column
        n_ids = n_ids * n_word_ids
    return pd.factorize(ids)[0]
