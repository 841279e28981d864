"""Size-tiered suffix arrays that make up one shard of the suffix index.

A *window* is a substring of the match length, and a *segment* is a slice of a document covering consecutive windows.
The arrays are sparse: they sample every ninth suffix of a segment, aligned identically for equal windows, so each
suffix represents up to nine windows starting 0 to 8 bytes before it. Suffixes are sorted by their *cores*, the bytes
common to all of those windows. Windows with equal cores are equal if their remaining eight bytes also match.
"""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardmill.llm.arrays import (
    sliding_byte_view,
    is_run_start,
    binary_parts,
    lengths_to_offsets,
    union_spans_by_group,
    expand_ranges,
)
from cardmill.llm.blocks import compress_batch, decompress_batch

STRIDE = 9
# In periodic text like "=-=-=-", one segment also represents its overlapping copies, which span ``reach`` more bytes.
SEGMENT_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "doc_id": pa.int64(),
        "offset": pa.int32(),
        "phase": pa.int8(),
        "text": pa.large_binary(),
        "reach": pa.int32(),
    }
)

_SUFFIX_SCHEMA = pa.schema(
    {"owners": pa.int32(), "starts": pa.int16(), "live": pa.int16()}
)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(STRIDE)], dtype=np.uint64
)


@dataclass
class Level:
    """A suffix array over a batch of segments. Suffix ``i`` starts at byte ``starts[i]`` of segment ``owners[i]``.

    Bit ``d`` of ``live`` stays set until the window starting ``d`` bytes before the suffix is found in a document with
    a smaller id. Only live windows need to be matched again. ``stored_as`` names the level's persisted copy, if that
    copy is up to date.
    """

    segments: pa.RecordBatch
    owners: np.ndarray
    starts: np.ndarray
    live: np.ndarray
    stored_as: str | None = None

    @classmethod
    def unsorted(cls, segments: pa.RecordBatch, match_length: int) -> "Level":
        last_window = binary_parts(segments["text"])[1] - match_length
        phases = segments["phase"].to_numpy()
        counts = (last_window + STRIDE - 1 - phases) // STRIDE + 1
        segment_ids = np.repeat(np.arange(len(segments), dtype=np.int32), counts)
        starts = phases[segment_ids] + STRIDE * expand_ranges(
            np.zeros_like(counts), counts
        )
        live = (2 << np.minimum(starts, STRIDE - 1)) - (
            1 << np.maximum(starts - last_window[segment_ids], 0)
        )
        return cls(
            segments, segment_ids, starts.astype(np.int16), live.astype(np.int16)
        )

    @classmethod
    def from_blocks(cls, stored_as: str, segments: bytes, suffixes: bytes) -> "Level":
        columns = (
            column.to_numpy().copy()
            for column in decompress_batch(suffixes, _SUFFIX_SCHEMA).columns
        )
        return cls(decompress_batch(segments, SEGMENT_SCHEMA), *columns, stored_as)

    def to_blocks(self) -> tuple[bytes, bytes]:
        return compress_batch(self.segments), compress_batch(
            pa.record_batch(
                [self.owners, self.starts, self.live], schema=_SUFFIX_SCHEMA
            )
        )

    @property
    def size_class(self) -> int:
        return len(self.owners).bit_length()

    def read(
        self,
        dtype: str,
        suffixes: np.ndarray | slice = slice(None),
        shifts: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Read a ``dtype`` value at an offset of ``shifts`` bytes from the start of each selected suffix."""
        text, lengths = binary_parts(self.segments["text"])
        return sliding_byte_view(text, dtype)[
            lengths_to_offsets(lengths)[self.owners[suffixes]]
            + self.starts[suffixes]
            + shifts
        ]

    def followed_by(self, other: "Level") -> "Level":
        return Level(
            pa.concat_batches([self.segments, other.segments]),
            np.concatenate([self.owners, other.owners + len(self.segments)]),
            np.concatenate([self.starts, other.starts]),
            np.concatenate([self.live, other.live]),
        )

    def arranged(self, order: np.ndarray) -> "Level":
        """Return a reordered level, dropping suffixes with no live windows and any segments left unreferenced."""
        order = order[self.live[order] != 0]
        segment_ids = self.owners[order]
        is_referenced = np.zeros(len(self.segments), dtype=bool)
        is_referenced[segment_ids] = True
        new_ids = np.cumsum(is_referenced, dtype=np.int32) - 1
        return Level(
            self.segments.filter(is_referenced),
            new_ids[segment_ids],
            self.starts[order],
            self.live[order],
        )


class _Windows(NamedTuple):
    """Windows starting ``shifts`` bytes before ``suffixes``. Two are equal if their ``groups`` and ``flanks`` match."""

    suffixes: np.ndarray
    shifts: np.ndarray
    groups: np.ndarray
    flanks: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass
class TieredSuffixArrays:
    """Suffix arrays in decreasing size classes, giving O(log n) levels and O(log n) merges per suffix."""

    match_length: int
    levels: list[Level] = field(default_factory=list)

    def add(self, segments: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Index a batch and return the document ids, starts and ends of the duplicate spans found.

        Batches may arrive in any order. When two windows match, the one with the larger document id is reported,
        even if it was indexed first.
        """
        new_level = Level.unsorted(segments, self.match_length)
        cores = self._cores(new_level)
        order = np.argsort(cores, kind="stable")
        cores = cores[order]
        is_start = is_run_start(cores)
        core_ids, cores = np.cumsum(is_start) - 1, cores[is_start]

        matches = [(level, *self._merge_scan(level, cores)) for level in self.levels]
        is_candidate = (
            np.bincount(
                np.concatenate(
                    [core_ids, *(matched_ids for _, _, matched_ids in matches)]
                )
            )[core_ids]
            > 1
        )
        spans = self._retire_repeats(
            [*matches, (new_level, order[is_candidate], core_ids[is_candidate])]
        )
        self._push(new_level.arranged(order))
        return spans

    def _cores(self, level: Level) -> np.ndarray:
        return level.read(f"S{self.match_length - STRIDE + 1}")

    def _merge_scan(
        self, level: Level, query_cores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted cores in a level. Return the matching suffixes and each one's index in ``query_cores``."""
        cores = self._cores(level)
        lower_bounds = np.searchsorted(cores, query_cores)
        matched_ids = np.flatnonzero(
            cores[np.minimum(lower_bounds, len(cores) - 1)] == query_cores
        )
        counts = (
            np.searchsorted(cores, query_cores[matched_ids], side="right")
            - lower_bounds[matched_ids]
        )
        return expand_ranges(lower_bounds[matched_ids], counts), np.repeat(
            matched_ids, counts
        )

    def _retire_repeats(
        self, matches: list[tuple[Level, np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, ...]:
        """Find duplicate live windows among suffixes with equal cores, clear their bits and return their spans.

        A window is a duplicate if it also occurs in a document with a smaller id.
        """
        by_level = [self._live_windows(*match) for match in matches]
        windows = _Windows(*map(np.concatenate, zip(*by_level, strict=True)))
        order = np.lexsort([windows.flanks, windows.groups])
        is_start = is_run_start(windows.groups[order], windows.flanks[order])
        min_doc_ids = np.minimum.reduceat(
            windows.doc_ids[order], np.flatnonzero(is_start)
        )[np.cumsum(is_start) - 1]
        is_duplicate = np.empty(len(order), dtype=bool)
        is_duplicate[order] = windows.doc_ids[order] > min_doc_ids

        duplicate_masks = np.split(
            is_duplicate,
            lengths_to_offsets(
                [len(level_windows.suffixes) for level_windows in by_level]
            )[1:-1],
        )
        for (level, *_), level_windows, mask in zip(
            matches, by_level, duplicate_masks, strict=True
        ):
            if mask.any():
                np.subtract.at(
                    level.live,
                    level_windows.suffixes[mask],
                    (1 << level_windows.shifts[mask]).astype(np.int16),
                )
                level.stored_as = None
        return union_spans_by_group(
            windows.doc_ids[is_duplicate],
            windows.starts[is_duplicate],
            windows.ends[is_duplicate],
        )

    def _live_windows(
        self, level: Level, suffixes: np.ndarray, core_ids: np.ndarray
    ) -> _Windows:
        rows, shifts = np.nonzero(
            level.live[suffixes, None] >> np.arange(STRIDE, dtype=np.int16) & 1
        )
        suffixes = suffixes[rows]
        heads = level.read("<u8", suffixes, -shifts)
        tails = level.read("<u8", suffixes, self.match_length - 8 - shifts)
        flanks = heads & _LOW_BYTE_MASKS[shifts] | tails & ~_LOW_BYTE_MASKS[shifts]
        segment_ids = level.owners[suffixes]
        doc_ids, offsets, reach = (
            level.segments[name].to_numpy()[segment_ids]
            for name in ("doc_id", "offset", "reach")
        )
        starts = offsets + level.starts[suffixes] - shifts
        groups = core_ids[rows] * STRIDE + shifts
        ends = starts + self.match_length + reach
        return _Windows(suffixes, shifts, groups, flanks, doc_ids, starts, ends)

    def _push(self, level: Level) -> None:
        while (
            level.size_class
            and self.levels
            and self.levels[-1].size_class <= level.size_class
        ):
            combined = self.levels.pop().followed_by(level)
            # NumPy's stable sort finds the two sorted runs and merges them in one pass.
            level = combined.arranged(np.argsort(self._cores(combined), kind="stable"))
        if level.size_class:
            self.levels.append(level)
