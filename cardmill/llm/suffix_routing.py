"""Split documents into segments and partition them so that equal windows always go to the same shard.

Each window is routed by its *anchor* (minimizer), the short substring with the smallest hash. Adjacent windows usually
share an anchor, so they are shuffled together as one segment.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col

from cardmill.llm.arrays import (
    sliding_byte_view,
    is_run_start,
    binary_array,
    binary_parts,
    lengths_to_offsets,
    mix_hashes,
)
from cardmill.llm.suffix_levels import STRIDE
from cardmill.llm.texts import iter_batch_rows, chunks

BITMAP_BYTES = 2**23

_BUCKETS_PER_SHARD = 64
_STEP_BYTES = 2**16
_COMBINE_BYTES = 2**22
_STEPS_PER_LIMIT = 128
_POSITION_MASK = np.uint64(2**20 - 1)


@dataclass(frozen=True)
class Routing:
    """A partitioner that hashes anchors into buckets and assigns the buckets round-robin to ``n_shards`` shards.

    A very frequent phrase would overload its shard. To limit this skew, windows in the hot buckets of ``crowded[0]``
    use an anchor twice as long, and those that then land in ``crowded[1]`` are hashed on all their bytes. Both are
    bitmaps of 64-bit words, indexed by bucket id modulo the number of bits.
    """

    match_length: int
    n_shards: int
    crowded: tuple[np.ndarray, ...] = ()

    def __post_init__(self):
        if not 24 <= self.match_length <= 1024:
            raise ValueError("match_length must be between 24 and 1024 bytes")

    def balanced_for(
        self, texts: DataFrame, bucket_bytes: int, bitmap_bytes: int = BITMAP_BYTES
    ) -> "Routing":
        """Estimate bucket sizes over all texts and return a routing that marks those above ``bucket_bytes`` as hot.

        Regardless of corpus size, the driver and tasks receive only two bitmaps of at most ``bitmap_bytes`` each.
        Sizes are approximate, and a bucket may collide with a hot one in the bitmap. False positives only lengthen
        some anchors, which affects partitioning but never what is removed.
        """
        routing = replace(self, crowded=())
        n_words = ceil(min(self.n_shards * _BUCKETS_PER_SHARD, 8 * bitmap_bytes) / 64)
        for _ in range(2):
            estimate_sizes = partial(
                routing._weigh, step=max(bucket_bytes // _STEPS_PER_LIMIT, 1)
            )
            sizes_by_bucket = texts.mapInArrow(
                estimate_sizes, "bucket long, n_bytes long"
            ).groupBy("bucket")
            hot_buckets = sizes_by_bucket.agg(F.sum("n_bytes").alias("n_bytes")).where(
                col("n_bytes") > bucket_bytes
            )
            bitmap = _build_bitmap(hot_buckets, n_words)
            if not bitmap.any():
                break
            routing = replace(routing, crowded=(*routing.crowded, bitmap))
        return routing

    def segments(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
        """Split a task's ``(doc_id, text)`` rows into segments, yielding ``(segments to index, known duplicates)``.

        A segment is a known duplicate if it also occurs in a document with a smaller id in the same chunk. This
        map-side deduplication keeps heavily repeated text from overloading a few shards. Both batches have the
        ``SEGMENT_SCHEMA`` columns plus ``tier`` and ``bucket``.
        """
        text_slices = (
            (
                doc_id,
                offset,
                text[offset : offset + _STEP_BYTES + self.match_length - 1],
            )
            for doc_id, text in iter_batch_rows(batches)
            for offset in range(0, len(text) - self.match_length + 1, _STEP_BYTES)
        )
        segment_batches = map(
            self._cut,
            chunks(text_slices, lambda text_slice: len(text_slice[2]), _STEP_BYTES),
        )
        for chunk in chunks(segment_batches, attrgetter("nbytes"), _COMBINE_BYTES):
            yield _combine_duplicate_segments(
                pa.concat_batches(chunk), self.match_length
            )

    def _weigh(
        self, batches: Iterator[pa.RecordBatch], step: int
    ) -> Iterator[pa.RecordBatch]:
        """Estimate bucket sizes by sampling the segments every ``step`` bytes, which keeps the output small."""
        running_bytes = 0
        for segments, _ in self.segments(batches):
            is_last_tier = segments["tier"].to_numpy() == len(self.crowded)
            bounds = running_bytes + lengths_to_offsets(
                binary_parts(segments["text"])[1][is_last_tier]
            )
            estimated_bytes = np.diff(bounds // step) * step
            running_bytes = bounds[-1]
            estimates = pa.record_batch(
                {
                    "bucket": segments["bucket"].filter(is_last_tier),
                    "n_bytes": estimated_bytes,
                }
            )
            yield estimates.filter(estimated_bytes > 0)

    def _cut(self, text_slices: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        doc_ids, offsets, texts = zip(*text_slices, strict=True)
        bounds = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(b"".join([*texts, bytes(2 * self.match_length)]), np.uint8)
        anchors, tiers = self._anchors(data[: bounds[-1]])

        window_ends = bounds[1:] - self.match_length + 1
        is_start = np.append(is_run_start(anchors, tiers), True)
        is_start[bounds[:-1]] = is_start[window_ends] = True
        edges = np.flatnonzero(is_start)
        slice_ids = np.searchsorted(bounds, edges[:-1], side="right") - 1
        in_bounds = edges[:-1] < window_ends[slice_ids]
        starts = edges[:-1][in_bounds]
        lengths = np.diff(edges)[in_bounds] + self.match_length - 1
        slice_ids = slice_ids[in_bounds]

        width = lengths.max()
        padded = sliding_byte_view(data, f"V{width}")[starts].view(np.uint8)
        text = binary_array(
            padded[np.tri(width + 1, width, -1, dtype=bool)[lengths].ravel()], lengths
        )
        buckets = self._buckets(anchors[starts])
        phases = ((anchors[starts] & _POSITION_MASK).astype(np.int64) - starts) % STRIDE
        columns = {
            "shard": (buckets % self.n_shards).astype(np.int32),
            "doc_id": np.array(doc_ids)[slice_ids],
            "offset": (
                np.array(offsets)[slice_ids] + starts - bounds[slice_ids]
            ).astype(np.int32),
            "phase": phases.astype(np.int8),
        }
        return pa.record_batch(
            {**columns, "text": text, "tier": tiers[starts], "bucket": buckets}
        )

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor (packed hash and position) and tier (how many times it was lengthened)."""
        uint64_values = sliding_byte_view(data, "<u8").copy()
        anchors = self._least_substrings(uint64_values, self.match_length // 3)
        tiers = np.zeros(len(anchors), dtype=np.int8)
        for tier, hot_bitmap in enumerate(self.crowded):
            is_start = is_run_start(anchors)
            is_hot = _is_bit_set(hot_bitmap, self._buckets(anchors[is_start]))
            needs_reroute = is_hot[np.cumsum(is_start) - 1] & (tiers == tier)
            if needs_reroute.any():
                anchors[needs_reroute] = self._least_substrings(
                    uint64_values, self.match_length * (tier + 2) // 3
                )[needs_reroute]
                tiers += needs_reroute
        return anchors, tiers

    def _least_substrings(self, uint64_values: np.ndarray, length: int) -> np.ndarray:
        count = len(uint64_values) + 8 - length
        min_hashes = mix_hashes(
            *(
                uint64_values[offset : offset + count]
                for offset in [*range(0, length - 8, 8), length - 8]
            )
        )
        min_hashes = min_hashes & ~_POSITION_MASK | np.arange(count, dtype=np.uint64)
        n_covered = 1
        n_per_window = self.match_length - length + 1
        while step := min(n_covered, n_per_window - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return min_hashes

    def _buckets(self, anchors: np.ndarray) -> np.ndarray:
        return (
            mix_hashes(anchors & ~_POSITION_MASK) % (self.n_shards * _BUCKETS_PER_SHARD)
        ).astype(np.int64)


def _build_bitmap(buckets: DataFrame, n_words: int) -> np.ndarray:
    """Build a bitmap of the ``bucket`` ids. Bits are aggregated in Spark, so at most one row per word is collected."""
    bits = buckets.selectExpr(
        f"(bucket div 64) % {n_words:d} AS word",
        "shiftleft(1L, int(bucket % 64)) AS bits",
    )
    words = bits.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(n_words, dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _is_bit_set(bitmap: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    words, bits = np.divmod(buckets, 64)
    return (bitmap[words % len(bitmap)] >> bits & 1).astype(bool)


def _combine_duplicate_segments(
    segments: pa.RecordBatch, match_length: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Merge overlapping copies of a segment into the first one and return ``(segments to index, known duplicates)``."""
    text_ids = segments["text"].dictionary_encode().indices.to_numpy()
    order = np.argsort(text_ids, kind="stable")
    doc_ids, offsets = (segments[name].to_numpy() for name in ("doc_id", "offset"))
    is_start = is_run_start(text_ids[order], doc_ids[order]) | (
        np.diff(offsets[order], prepend=0) > match_length
    )
    first_rows = order[is_start]
    last_rows = order[np.roll(is_start, -1)]
    reach = np.full(len(segments), -1, dtype=np.int32)
    reach[first_rows] = offsets[last_rows] - offsets[first_rows]

    min_doc_ids = np.full(len(segments), doc_ids.max())
    np.minimum.at(min_doc_ids, text_ids, doc_ids)
    segments, is_duplicate = (
        segments.append_column("reach", pa.array(reach)),
        doc_ids > min_doc_ids[text_ids],
    )
    return segments.filter((reach >= 0) & ~is_duplicate), segments.filter(
        (reach >= 0) & is_duplicate
    )
