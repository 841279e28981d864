"""Find benchmark passages in training documents using word-level Wu-Manber multi-pattern search."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    least,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
    zeroifnull,
)

from cardmill.llm.arrays import (
    lengths_to_offsets,
    split_by_group,
    mix_hashes,
    union_spans,
    expand_ranges,
)
from cardmill.llm.texts import (
    CachedBroadcast,
    Words,
    unused_column_name,
    with_text_columns,
    word_table,
)
from cardmill.operators.grouping import join_lookup
from cardmill.workspace import scratch_table

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 2**27

# Worker memory overhead on top of the benchmark text.
_BYTES_PER_WORD = 16
_BYTES_PER_PASSAGE = 100

_PASSAGE_WINDOWS = 1024
_PATTERNS_PER_STEP = 2**15
_FEW_PATTERNS = 16
_LANE_WORDS = 128
_ALPHANUMERIC = word_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), lower=True
)
_HITS_SCHEMA = "n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>"


class ShiftTable:
    """Wu-Manber tables for equal-length patterns, given as the rows ``pattern_ids`` of a matrix of word hashes.

    A block is two words, or one for patterns too short to benefit from two. ``shifts`` maps the hash of a window's last
    block to how far the window can advance without missing a match. When the shift is zero, the block hash selects a
    bucket of patterns. Buckets are sorted by full pattern hash, so lookups are cheap even in large buckets.
    """

    def __init__(self, hashes: np.ndarray, pattern_ids: np.ndarray):
        self.length = hashes.shape[1]
        self._block = 2 if self.length > 3 else 1
        self._slot_bits = min(
            max((8 * self.length * len(pattern_ids)).bit_length(), 12), 24
        )
        self.shifts = np.full(
            2**self._slot_bits, min(self.length - self._block + 1, 255), dtype=np.uint8
        )
        self._keys = np.empty(len(pattern_ids), np.uint64)
        for start in range(0, len(pattern_ids), _PATTERNS_PER_STEP):
            batch = hashes[pattern_ids[start : start + _PATTERNS_PER_STEP]]
            self._keys[start : start + len(batch)] = self._bucket_keys(batch)
            for end in range(self._block, self.length + 1):
                slots = self._slots(batch[:, :end])
                self.shifts[slots] = np.minimum(
                    self.shifts[slots], min(self.length - end, 255)
                )
        self._pattern_nos = pattern_ids[np.argsort(self._keys)]
        self._keys.sort()

    def candidates(self, words: Words) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the start word of each candidate match, and the patterns to verify it against."""
        starts = self._stops(words) - self.length
        keys = self._bucket_keys(words.hashes(starts[:, None] + np.arange(self.length)))
        lows, highs = (
            np.searchsorted(self._keys, keys, side=side) for side in ("left", "right")
        )
        has_match = lows < highs
        return starts[has_match], [
            self._pattern_nos[low:high]
            for low, high in zip(lows[has_match], highs[has_match], strict=True)
        ]

    def _stops(self, words: Words) -> np.ndarray:
        """Return the ends of the windows with zero shift. The scan is vectorized, with one cursor per lane of text."""
        cursors = np.arange(self.length, len(words) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words) + 1)
        window_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(words.hashes(cursors[:, None] + np.arange(-self._block, 0)))
            ]
            window_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(window_ends)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return mix_hashes(*hashes[:, -self._block :].T) >> (64 - self._slot_bits)

    def _bucket_keys(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self._slots(hashes) << (64 - self._slot_bits)
            | mix_hashes(*hashes.T) >> self._slot_bits
        )


class PatternSet:
    """All word windows of the given passages. Each passage comes from one item and has single spaces between words.

    Each word is stored once, and a pattern is identified by the index of its first word. Only the passages are
    broadcast; each worker builds the tables lazily.
    """

    def __init__(
        self,
        passages: Sequence[bytes],
        item_ids: Sequence[str | None],
        window_words: int,
    ):
        self._text = b" ".join([*passages, b""])
        self._item_ids = item_ids
        self._window_words = window_words
        self._first = lengths_to_offsets(
            [passage.count(b" ") + 1 for passage in passages]
        )
        self._shared_windows: dict[bytes, frozenset] = {}

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield the text index, start word, end word and item ids of every match, verified by exact comparison."""
        for table in self._tables:
            positions, buckets = table.candidates(words)
            text_indices = words.text_of(positions)
            starts = positions - words.first[text_indices]
            in_bounds = starts + table.length <= words.counts[text_indices]
            candidates = (
                words.phrases(positions, table.length),
                in_bounds,
                text_indices.tolist(),
                starts.tolist(),
                buckets,
            )
            for phrase, within_text, text_idx, start, bucket in zip(
                *candidates, strict=True
            ):
                if within_text and (
                    items := self._items_with(phrase, bucket, table.length)
                ):
                    yield text_idx, start, start + table.length, items

    def _items_with(self, phrase: bytes, bucket: np.ndarray, length: int) -> frozenset:
        """Return the item ids of the bucket's patterns that equal ``phrase``. Results for large buckets are cached."""
        if phrase in self._shared_windows:
            return self._shared_windows[phrase]
        matches = (
            idx
            for idx in bucket.tolist()
            if self._text[self._bounds[idx] : self._bounds[idx + length] - 1] == phrase
        )
        items = frozenset(
            self._item_ids[self._first.searchsorted(idx, "right") - 1]
            for idx in matches
        )
        if len(bucket) > _FEW_PATTERNS:
            self._shared_windows[phrase] = items
        return items

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.flatnonzero(
            np.frombuffer(b" " + self._text, np.uint8) == ord(" ")
        ).astype(np.uint32)

    @cached_property
    def _tables(self) -> list[ShiftTable]:
        hashes = np.empty(self._first[-1], np.uint64)
        counts = np.diff(self._first)
        for start, end in pairwise(
            [*range(0, len(hashes), _PATTERNS_PER_STEP), len(hashes)]
        ):
            hashes[start:end] = Words(
                [self._text[self._bounds[start] : self._bounds[end]]], _ALPHANUMERIC
            ).hashes()
        lengths = np.minimum(counts, self._window_words)
        tables = []
        for length in np.unique(lengths).tolist():
            starts = expand_ranges(
                self._first[:-1][lengths == length],
                counts[lengths == length] - length + 1,
            )
            tables.append(
                ShiftTable(
                    np.lib.stride_tricks.sliding_window_view(hashes, length),
                    starts.astype(np.int32),
                )
            )
        return tables


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag the words in each document that match ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Items shorter than the window must match in full, and items without
    words are ignored. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Adds
    ``n_words``, ``n_hit``, ``hit_spans`` (word indices, end exclusive), ``item_ids`` (distinct, sorted strings) and
    ``contaminated``, which is true if at least one word and at least ``min_hit_percent`` of the words match. Items with
    a null id produce hits but are not listed. Each row gets its own result; a null or empty text is not contaminated.

    The benchmark is measured and broadcast one block at a time. Each block uses about ``block_bytes`` of worker memory,
    roughly four times the size of its text, and requires one scan of the documents. The documents are shuffled only to
    join the hits from additional blocks. Empty ``docs`` give an empty result, and an empty benchmark gives no hits.
    """
    split_items = with_text_columns(
        benchmark,
        partial(_split_passages, length=window_words),
        "phrases array<binary>, n_words long",
    )
    n_bytes = (
        F.length("phrase")
        + _BYTES_PER_PASSAGE
        + _BYTES_PER_WORD * least("n_words", lit(_PASSAGE_WINDOWS))
    )
    passages = split_items.withColumn("phrase", explode("phrases"))
    passages = passages.select(
        "phrase", col("item_id").cast("string"), n_bytes.alias("n_bytes")
    )
    passages = scratch_table(passages.distinct())
    total_bytes = passages.agg(zeroifnull(F.sum("n_bytes"))).first()[0]
    n_blocks = max(1, ceil(total_bytes / block_bytes))

    def broadcast_patterns(block_idx: int) -> CachedBroadcast[PatternSet]:
        block = passages.where(
            pmod(xxhash64("phrase", "item_id"), lit(n_blocks)) == block_idx
        ).drop("n_bytes")
        return CachedBroadcast(
            docs.sparkSession,
            PatternSet(*block.toArrow().to_pydict().values(), window_words),
        )

    block_hits, key_col = [], unused_column_name(docs)
    row_key = sha2(
        concat_ws(
            ":", col("doc_id").cast("string"), sha2(col("text").cast("binary"), 256)
        ),
        256,
    )
    for block_idx in range(1, n_blocks):
        broadcast = broadcast_patterns(block_idx)
        hits = _match_patterns(docs, broadcast, lit(None)).where("n_hit > 0")
        block_hits.append(
            scratch_table(
                hits.select(
                    row_key.alias(key_col),
                    struct("hit_spans", "item_ids").alias("hits"),
                )
            )
        )
        broadcast.release()

    prior_hits_col = lit(None)
    if block_hits:
        hits_by_row = (
            reduce(DataFrame.union, block_hits)
            .groupBy(key_col)
            .agg(collect_set("hits").alias(f"{key_col}hits"))
        )
        docs, prior_hits_col = join_lookup(
            docs.withColumn(key_col, row_key), hits_by_row, [key_col], "left"
        ), col(f"{key_col}hits")
    scanned = _match_patterns(docs, broadcast_patterns(0), prior_hits_col).drop(
        key_col, f"{key_col}hits"
    )
    n_hit = col("n_hit")
    return scanned.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, keeping exactly the input columns."""
    scanned = find_contamination(
        docs.select("doc_id", "text", struct("*").alias("row")), benchmark, **options
    )
    return scanned.where(~col("contaminated")).select("row.*")


def _split_passages(texts: Sequence[bytes], length: int) -> Iterable[tuple]:
    """For each item, return overlapping, size-bounded passages that cover each window once, and its word count."""
    words = Words(texts, _ALPHANUMERIC)
    counts = (words.counts - np.clip(words.counts, 1, length)) // _PASSAGE_WINDOWS + 1
    text_indices = np.repeat(np.arange(len(texts)), counts)
    starts = _PASSAGE_WINDOWS * expand_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(
        words.counts[text_indices] - starts, _PASSAGE_WINDOWS + length - 1
    )
    phrases = words.phrases(words.first[text_indices] + starts, lengths)
    return zip(
        split_by_group(text_indices, phrases, len(texts)), words.counts, strict=True
    )


def _match_patterns(
    docs: DataFrame, broadcast: CachedBroadcast[PatternSet], prior_hits_col: Column
) -> DataFrame:
    def search(
        texts: Sequence[bytes], prior_hits: Sequence[list | None]
    ) -> Iterator[tuple]:
        words = Words(texts, _ALPHANUMERIC)
        patterns = broadcast.value
        spans = defaultdict(list)
        matched_items = defaultdict(set)
        for text_idx, start, end, items in patterns.occurrences(words):
            spans[text_idx].append((start, end))
            matched_items[text_idx].add(items)
        for text_idx, n_words in enumerate(words.counts):
            items = set().union(*matched_items[text_idx]) - {None}
            for hits in prior_hits[text_idx] or ():
                spans[text_idx] += [
                    (span["start"], span["end"]) for span in hits["hit_spans"]
                ]
                items.update(hits["item_ids"])
            merged_spans = (
                list(zip(*union_spans(*np.array(spans[text_idx]).T), strict=True))
                if spans[text_idx]
                else []
            )
            yield n_words, sum(
                end - start for start, end in merged_spans
            ), merged_spans, sorted(items)

    return with_text_columns(docs, search, _HITS_SCHEMA, prior_hits_col)
