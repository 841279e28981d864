"""Use prefix filtering to pair regions with similar earlier regions in their group, avoiding an all-pairs comparison.

Every filter is a necessary condition on hashed tokens, so none drops a pair that exact verification would accept.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

from cardmill.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    mix_hashes,
    segment_sums,
    expand_ranges,
)
from cardmill.llm.compact_windows import PassageConfig, hash_shingles
from cardmill.llm.texts import Words

_LOOKUPS_PER_STEP = 2**19


class RegionIndex:
    """Inverted index from tokens to source regions. Regions must be sorted by group, then earliest first.

    Each region is either a *source* or a *query*, which is matched against the sources that precede it. An *entry* is
    a distinct (region, token) pair.
    """

    def __init__(
        self,
        words: Words,
        groups: np.ndarray,
        is_source: np.ndarray,
        rules: PassageConfig,
    ):
        self._words = words
        self._groups = groups
        self._is_source = is_source
        self._rules = rules
        n_tokens = words.counts - rules.shingle_words + 1
        n_regions = len(groups)
        positions = expand_ranges(words.first[:-1], n_tokens)
        region_ids = np.repeat(np.arange(n_regions), n_tokens)
        tokens, _ = pd.factorize(
            mix_hashes(
                hash_shingles(words, rules)[positions],
                groups[region_ids].astype(np.uint64),
            )
        )
        order = np.sort(tokens << 32 | np.arange(len(tokens))) & 0xFFFFFFFF
        is_first = is_run_start(tokens[order], region_ids[order])
        first_idx, last_idx = order[is_first], order[np.roll(is_first, -1)]

        is_indexed = is_source[region_ids[first_idx]]
        position_order = np.argsort(first_idx)
        self._postings = (tokens * n_regions + region_ids)[first_idx[is_indexed]]
        posting_ends = lengths_to_offsets(is_indexed)[:-1]
        posting_starts = posting_ends[is_run_start(tokens[first_idx])][
            tokens[first_idx]
        ]
        first_idx, last_idx, self._lows, self._n_holders = (
            array[position_order]
            for array in (
                first_idx,
                last_idx,
                posting_starts,
                posting_ends - posting_starts,
            )
        )
        self._owners = region_ids[first_idx]
        self._tokens = tokens[first_idx] * n_regions
        self._first_places = positions[first_idx]
        self._last_places = positions[last_idx]
        self._codes, self._n_entries = pd.Index(
            self._tokens + self._owners
        ), np.bincount(self._owners)
        self._entry_bounds, self._n_repeats = (
            lengths_to_offsets(self._n_entries),
            n_tokens - self._n_entries,
        )

    def candidates(self, is_kept: np.ndarray) -> Iterator[list[int]]:
        """Yield ``[query, source, start_word, end_word]`` for pairs whose overlap could remove a word in ``is_kept``.

        Pairs are ordered by query and then by source.
        """
        probes = np.flatnonzero(
            self._probes(is_kept)
            & (self._n_holders > 0)
            & ~self._is_source[self._owners]
        )
        queries = self._owners[probes]
        n_regions = len(self._groups)
        cumulative_kept = lengths_to_offsets(is_kept)
        n_lookups = (
            np.bincount(queries, self._n_holders[probes], n_regions) * self._n_entries
        )
        batch_ids = np.cumsum(n_lookups)[queries] // _LOOKUPS_PER_STEP
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(batch_ids)), len(probes)]
        ):
            n_postings = self._n_holders[probes[start:end]]
            sources = (
                self._postings[expand_ranges(self._lows[probes[start:end]], n_postings)]
                % n_regions
            )
            pairs = np.sort(
                np.repeat(queries[start:end], n_postings) * n_regions + sources
            )
            yield from self._confirmed(
                *np.divmod(pairs[is_run_start(pairs)], n_regions), cumulative_kept
            ).tolist()

    def _confirmed(
        self, queries: np.ndarray, sources: np.ndarray, cumulative_kept: np.ndarray
    ) -> np.ndarray:
        """Return pairs whose common tokens meet the count and density thresholds on both sides and span a kept word."""
        min_overlap = self._least_common(
            self._n_repeats[queries], self._n_repeats[sources]
        )
        n_common, n_gap_tokens, starts, ends = self._overlaps(
            queries, sources, min_overlap
        )
        is_candidate = (
            (n_common >= min_overlap)
            & (ends - starts >= self._rules.min_words)
            & (cumulative_kept[ends] > cumulative_kept[starts])
        )
        n_gap_tokens[is_candidate] += self._overlaps(
            sources[is_candidate], queries[is_candidate], min_overlap[is_candidate]
        )[1]
        is_candidate &= (
            n_common / (n_common + n_gap_tokens) >= self._rules.min_similarity
        )
        return np.column_stack([queries, sources, starts, ends])[is_candidate]

    def _probes(self, is_kept: np.ndarray) -> np.ndarray:
        """Return a mask of the entries to probe, choosing the cheapest of three probe sets for each region.

        A matching source must contain an entry from each set. A similar passage shares too many tokens to miss all of
        the rarest ones. It must also start with a common token early enough, and end with one late enough, to reach
        the minimum length and cover a kept word.
        """
        rules = self._rules
        region_ids = self._owners
        first_words = self._words.first
        max_repeats = np.maximum.reduceat(
            self._n_repeats, np.flatnonzero(is_run_start(self._groups))
        )[self._groups]
        max_misses = self._n_entries - self._least_common(self._n_repeats, max_repeats)
        ranks = np.empty_like(region_ids)
        ranks[np.argsort(region_ids << 32 | self._n_holders)] = (
            np.arange(len(region_ids)) - self._entry_bounds[region_ids]
        )

        kept_positions = np.concatenate([[-1], np.flatnonzero(is_kept), [len(is_kept)]])
        kept_bounds = np.searchsorted(kept_positions, first_words)
        latest_start = np.minimum(
            kept_positions[kept_bounds[1:] - 1], first_words[1:] - rules.min_words
        )
        earliest_end = np.maximum(
            kept_positions[kept_bounds[:-1]] + 1, first_words[:-1] + rules.min_words
        )
        probe_masks = [
            ranks <= max_misses[region_ids],
            self._first_places <= latest_start[region_ids],
            self._last_places + rules.shingle_words >= earliest_end[region_ids],
        ]
        costs = [
            segment_sums(self._n_holders * mask, self._n_entries)
            for mask in probe_masks
        ]
        return np.choose(np.argmin(costs, axis=0)[region_ids], probe_masks)

    def _overlaps(
        self, regions: np.ndarray, other_regions: np.ndarray, min_overlap: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each pair's common token count, the fewest gap tokens among ``min_overlap`` common tokens, and the
        overlap's start and end word offsets, measured in ``regions``. Regions with repeated tokens report no gaps.
        """
        n_entries = self._n_entries[regions]
        entries = expand_ranges(self._entry_bounds[regions], n_entries)
        is_common = (
            self._codes.get_indexer(
                self._tokens[entries] + np.repeat(other_regions, n_entries)
            )
            >= 0
        )
        n_common = segment_sums(is_common, n_entries)
        common_entries = entries[is_common]
        pair_offsets = lengths_to_offsets(n_common)[:-1]
        positions = self._first_places[common_entries]
        ends = (
            np.maximum.reduceat(self._last_places[common_entries], pair_offsets)
            + self._rules.shingle_words
        )

        n_windows = np.maximum(n_common - min_overlap + 1, 0) * (
            self._n_repeats[regions] == 0
        )
        window_starts = expand_ranges(pair_offsets, n_windows)
        last_offsets = np.repeat(min_overlap - 1, n_windows)
        n_gap_tokens = np.zeros_like(n_common)
        gaps = (
            positions[window_starts + last_offsets]
            - positions[window_starts]
            - last_offsets
        )
        n_gap_tokens[n_windows > 0] = np.minimum.reduceat(
            gaps, lengths_to_offsets(n_windows)[:-1][n_windows > 0]
        )
        return n_common, n_gap_tokens, positions[pair_offsets], ends

    def _least_common(self, *n_repeats: np.ndarray) -> np.ndarray:
        """Return the minimum number of distinct tokens that similar passages share, given per-region repeat counts."""
        threshold = self._rules.min_similarity
        sizes = self._rules.min_tokens - np.array(n_repeats)
        return np.ceil(
            threshold
            * np.maximum(sizes.max(axis=0), sizes.sum(axis=0) / (1 + threshold))
            - 1e-9
        ).astype(np.int64)
