"""Compute MinHash signatures for all passages of a text at once, and verify candidate spans exactly.

A *token* is a word shingle. For a given hash function, each node of the Cartesian tree over the token hashes is a
*compact window* ``(left, centre, right)``: all subsequences inside it that contain its centre have the same MinHash.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from cardmill.llm.arrays import is_run_start, lengths_to_offsets, mix_hashes
from cardmill.llm.texts import Words

# Break ties by golden-ratio hashing of the position, so the trees stay shallow on runs of equal tokens.
_HASH_MULTIPLIER = 0x9E3779B1
_GAP = re.compile(rb"\x00\x00*")


@dataclass(frozen=True)
class PassageConfig:
    """Settings for near-duplicate passage detection.

    Two passages of at least ``min_words`` words are near duplicates if the Jaccard similarity of their shingle sets is
    at least ``min_similarity``. They become candidates if all ``hashes_per_band`` MinHash values match in any of the
    ``n_bands`` LSH bands.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_bands: int = 8
    hashes_per_band: int = 3

    def __post_init__(self):
        if (
            min(self.min_tokens, self.shingle_words, self.n_bands, self.hashes_per_band)
            < 1
        ):
            raise ValueError(
                "all counts must be positive, and a passage must hold a shingle"
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    @property
    def min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1


def compact_windows(
    hashes: np.ndarray,
    lefts: np.ndarray,
    rights: np.ndarray,
    min_width: int,
    max_width: int | None = None,
) -> np.ndarray:
    """Return the lefts, centres and rights of the Cartesian tree nodes at least ``min_width`` wide, sorted by centre.

    Each sorted range ``lefts .. rights`` of the 32-bit ``hashes`` has its own tree. A node extends to the nearest
    smaller hash on either side. Those hashes are its ancestors and are even wider, so the top of each tree can be built
    from just the few sliding-window minima of width ``min_width``. If ``max_width`` is set, a node extends only as far
    as its subsequences of that length do.
    """
    hashes, reach = np.ascontiguousarray(hashes, np.uint32), max_width or len(hashes)
    centres = _window_min_positions(hashes, min_width)
    keys = (
        hashes[centres].astype(np.int64) - 2**31
    ) << 32 | centres * _HASH_MULTIPLIER & 0xFFFFFFFF
    n_centres = np.diff(
        np.searchsorted(centres, lefts[1:]), prepend=0, append=len(centres)
    )
    lefts = np.maximum(
        _previous_smaller_positions(keys, centres, reach) + 1,
        np.repeat(lefts, n_centres),
    )
    rights = np.minimum(
        -_previous_smaller_positions(keys[::-1], -centres[::-1], reach)[::-1],
        np.repeat(rights, n_centres),
    )
    is_valid = (rights - lefts >= min_width) & (lefts <= centres) & (centres < rights)
    return np.array([lefts, centres, rights]).compress(is_valid, axis=1)


def _window_min_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of the values that are the minimum of some sliding window of size ``width``."""

    def sliding_reduce(reducer: np.ufunc, array: np.ndarray) -> np.ndarray:
        covered = 1
        while step := min(covered, width - covered):
            array = reducer(array[:-step], array[step:])
            covered = covered + step
        return array

    if len(values) < width:
        return np.empty(0, np.int64)
    padding = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(
        sliding_reduce(
            np.maximum,
            np.concatenate([padding, sliding_reduce(np.minimum, values), padding]),
        )
        == values
    )


def _previous_smaller_positions(
    keys: np.ndarray, positions: np.ndarray, reach: int
) -> np.ndarray:
    """Return the position of the previous smaller key for each key, clamped to at most ``reach`` positions back.

    ``positions`` must be ascending. Uses pointer jumping: on reaching a larger key, skip all that it already skipped.
    """
    nearest = np.arange(-1, len(keys) - 1)
    limits = positions - reach
    positions = np.append(positions, np.iinfo(np.int64).min)
    pending = np.flatnonzero(keys[:-1] > keys[1:]) + 1
    while len(pending):
        nearest[pending] = targets = nearest[nearest[pending]]
        pending = pending.compress(
            (keys[targets] > keys[pending]) & (positions[targets] > limits[pending])
        )
    return np.maximum(positions[nearest], limits)


def compute_region_signatures(
    words: Words, rules: PassageConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each band, yield the signature and the first and last word index of every region.

    All minimum-length passages in a region share its signature. Each compact window represents an interval of passage
    starts. Intersecting the intervals of a band's hash functions gives the intervals in which all of the band's MinHash
    values are constant.
    """
    long_enough = words.counts >= rules.min_words
    if not long_enough.any():
        return
    lefts = words.first[:-1][long_enough]
    rights = words.first[1:][long_enough] - rules.shingle_words + 1
    tokens = hash_shingles(words, rules)
    multipliers = (
        mix_hashes(
            np.arange(1, rules.n_bands * rules.hashes_per_band + 1, dtype=np.uint64)
        )
        | 1
    )

    for band in multipliers.reshape(rules.n_bands, -1):
        intervals = []
        for multiplier in band:
            hashes = (tokens * multiplier).astype("<u8", copy=False).view("<u4")[1::2]
            starts, centres, _ = compact_windows(
                hashes, lefts, rights, rules.min_tokens, rules.min_tokens
            )
            intervals.append((starts, hashes[centres].astype(np.uint64)))
        region_starts = np.sort(
            np.concatenate([starts for starts, _ in intervals]), kind="stable"
        )
        signatures = mix_hashes(
            *(
                min_hashes[np.searchsorted(starts, region_starts, side="right") - 1]
                for starts, min_hashes in intervals
            )
        )
        limits = np.repeat(
            rights - rules.min_tokens,
            np.diff(np.searchsorted(region_starts, lefts), append=len(region_starts)),
        )
        run_starts = np.flatnonzero(is_run_start(signatures, limits))
        region_starts, limits = region_starts[run_starts], limits[run_starts]
        last_starts = np.minimum(np.append(region_starts[1:] - 1, limits[-1]), limits)
        yield signatures[run_starts], region_starts, last_starts + rules.min_words - 1


def regions_around(
    words: Words, positions: np.ndarray, rules: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """For each token position, return the first and last word covered by the minimum-length passages containing it."""
    text_indices = words.text_of(positions)
    starts = np.maximum(positions - rules.min_tokens + 1, words.first[text_indices])
    return (
        starts,
        np.minimum(positions + rules.min_words, words.first[text_indices + 1]) - 1,
    )


def may_cut_more(
    first_matches: np.ndarray,
    last_matches: np.ndarray,
    n_matched: np.ndarray,
    is_kept: np.ndarray,
    rules: PassageConfig,
) -> np.ndarray:
    """Check whether sources matching only tokens ``first_matches .. last_matches`` could remove a word still kept.

    ``n_matched`` counts the region's tokens that occur in a source or repeat an earlier token. There are no false
    negatives: a passage starts and ends with common tokens, and shares at least ``min_similarity`` of its distinct ones.
    """
    is_candidate = (last_matches - first_matches + 1 >= rules.min_tokens) & (
        n_matched / rules.min_tokens >= rules.min_similarity
    )
    n_kept = lengths_to_offsets(is_kept)
    is_candidate[is_candidate] = (
        n_kept[last_matches[is_candidate] + rules.shingle_words]
        > n_kept[first_matches[is_candidate]]
    )
    return is_candidate


def is_repeat(tokens: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that duplicate an earlier token."""
    is_duplicate = np.ones(len(tokens), dtype=bool)
    is_duplicate[np.unique(tokens, return_index=True)[1]] = False
    return is_duplicate


def find_similar_passages(
    target_words: Sequence[bytes], source_words: Sequence[bytes], rules: PassageConfig
) -> Iterator[tuple[int, int, int, int, float]]:
    """Find near-duplicate passages of two spans, yielding the first and last word in each and the exact similarity.

    Both spans are trimmed to their outermost common shingles. If they are then below the similarity threshold, the one
    with the widest gap between common shingles is split at that gap, and both parts are retried. An exact duplicate is
    never split.
    """
    shingle_ids, id_counter = {}, count()
    target, source = (
        list(
            map(
                shingle_ids.setdefault,
                _shingles(words, rules.shingle_words),
                id_counter,
            )
        )
        for words in (target_words, source_words)
    )
    return find_similar_token_spans(target, source, rules)


def find_similar_token_spans(
    target: list[int], source: list[int], rules: PassageConfig
) -> Iterator[tuple[int, int, int, int, float]]:
    """Like ``find_similar_passages``, but for spans whose shingles are already encoded as integer ids."""
    pending = [(slice(0, len(target)), slice(0, len(source)))]
    while pending:
        target_span, source_span = pending.pop()
        if _is_short(target_span, source_span, rules) or not (
            common := set(target[target_span]).intersection(source[source_span])
        ):
            continue
        target_span, source_span = _trim_to_common_tokens(
            target, target_span, common
        ), _trim_to_common_tokens(source, source_span, common)
        if _is_short(target_span, source_span, rules):
            continue
        similarity = len(common) / len({*target[target_span], *source[source_span]})
        if similarity >= rules.min_similarity:
            last_word_offset = rules.shingle_words - 2
            yield target_span.start, target_span.stop + last_word_offset, source_span.start, source_span.stop + last_word_offset, similarity
            continue
        (target_gap, target_parts), (source_gap, source_parts) = _split(
            target, target_span, common
        ), _split(source, source_span, common)
        if target_gap >= source_gap:
            pending += [(part, source_span) for part in target_parts]
        else:
            pending += [(target_span, part) for part in source_parts]


def hash_shingles(words: Words, rules: PassageConfig) -> np.ndarray:
    return mix_hashes(
        *np.lib.stride_tricks.sliding_window_view(words.hashes(), rules.shingle_words).T
    )


def _shingles(words: Sequence[bytes], length: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[offset:] for offset in range(length)), strict=False)


def _is_short(target_span: slice, source_span: slice, rules: PassageConfig) -> bool:
    return (
        min(target_span.stop - target_span.start, source_span.stop - source_span.start)
        < rules.min_tokens
    )


def _trim_to_common_tokens(tokens: list[int], span: slice, common: set[int]) -> slice:
    """Trim a span so that it starts and ends with a common token."""
    start, stop = span.start, span.stop
    while tokens[start] not in common:
        start += 1
    while tokens[stop - 1] not in common:
        stop -= 1
    return slice(start, stop)


def _split(tokens: list[int], span: slice, common: set[int]) -> tuple[int, list[slice]]:
    """Return the width of the widest gap between common tokens and the slices around it. Ties go to the middle gap."""
    gaps = [
        gap.span()
        for gap in _GAP.finditer(bytes(map(common.__contains__, tokens[span])))
    ]
    if not gaps:
        return 0, []
    width = max(end - start for start, end in gaps)
    widest_starts = [span.start + start for start, end in gaps if end - start == width]
    split_at = widest_starts[len(widest_starts) // 2]
    return width, [slice(span.start, split_at), slice(split_at + width, span.stop)]
