"""Pack documents into as few training sequences as possible using the minimum bin slack heuristic."""

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cardmill.llm.arrays import lengths_to_offsets
from cardmill.llm.texts import (
    CachedBroadcast,
    arrow_schema,
    iter_batch_rows,
    chunks,
    text_bytes,
)
from cardmill.llm.tokens import Encoder
from cardmill.workspace import scratch_table

CAPACITY = 4096
PIECES_PER_POOL = 2**16

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = CAPACITY,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Tokenize documents and assign each piece a position in a sequence of at most ``capacity`` tokens.

    Only documents longer than a sequence are split. Returns one row per piece: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids`` (packed in the encoder's ``dtype``), ``ids_crc32`` (over the ids as little-endian uint32),
    ``sequence_id`` and ``offset`` (contiguous from 0). Every input row is treated as a document, even if its id is
    null or duplicated. Null or empty text yields only the EOS id. Equal-length pieces are assigned in ``doc_id`` order.

    Texts are encoded once. For packing, only the lengths are shuffled, hash-partitioned into pools of about
    ``pieces_per_pool`` so each pool reflects the corpus length distribution regardless of source layout. With multiple
    pools, which pieces share a sequence depends on the input partitioning. Empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    broadcast = CachedBroadcast(docs.sparkSession, encoder)
    schema = arrow_schema(_PIECES_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in chunks(
            broadcast.value.pieces(iter_batch_rows(batches), capacity),
            lambda piece: 64 + len(piece.ids),
        ):
            rows = [
                (*key, len(ids), zlib.crc32(ids.astype("<u4")), ids.tobytes())
                for *key, ids in pieces
            ]
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                (column, "ascending")
                for column in ("length", "doc_id", "piece", "row_no")
            ]
        )
        bin_ids, offsets = _places(
            minimum_slack_bins(pool["length"].to_pylist(), capacity)
        )
        sequence_ids = (pool["pool"][0].as_py() << 32) + bin_ids
        return pa.table(
            {"row_no": pool["row_no"], "sequence_id": sequence_ids, "offset": offsets}
        )

    encoded_df = docs.select(col("doc_id").cast("long"), text_bytes()).mapInArrow(
        encode, _PIECES_SCHEMA
    )
    pieces_df = scratch_table(
        encoded_df.withColumn("row_no", monotonically_increasing_id())
    )
    pool_id = pmod(
        xxhash64("row_no"), lit(max(1, ceil(pieces_df.count() / pieces_per_pool)))
    )
    pools = pieces_df.select(
        "row_no", "length", "doc_id", "piece", pool_id.alias("pool")
    ).groupBy("pool")
    assignments_df = pools.applyInArrow(
        pack_pool, "row_no long, sequence_id long, offset long"
    )
    return pieces_df.join(assignments_df, "row_no").drop("row_no")


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output by ``sequence_id`` into packed ``ids``, ``lengths`` and ``doc_ids``."""
    parts = sort_array(collect_list(struct("offset", "length", "doc_id", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences_df.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.length").alias("lengths"),
        col("parts.doc_id").alias("doc_ids"),
    )


def minimum_slack_bins(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin: the longest remaining piece plus the subset that minimises slack.

    Seeding each bin with the longest piece avoids using up short pieces while hard-to-fit long ones remain.
    """
    length_counts = Counter(lengths)
    sorted_lengths = sorted(length_counts)
    while sorted_lengths:
        longest = sorted_lengths[-1]
        length_counts[longest] -= 1
        subset = best_subset_sum(sorted_lengths, length_counts, capacity - longest)
        length_counts.subtract(subset)
        for length in {longest, *subset}:
            if not length_counts[length]:
                del sorted_lengths[bisect_right(sorted_lengths, length) - 1]
        yield [longest, *subset]


def best_subset_sum(
    sorted_lengths: list[int], length_counts: Counter, capacity: int
) -> list[int]:
    """Return the lengths from ``length_counts`` with the largest sum up to ``capacity``, preferring longer ones.

    ``sorted_lengths`` must be ascending. Uses bitset dynamic programming: bit ``s`` of ``sums`` is set if a subset of
    the pieces considered so far sums to ``s``, so adding a piece takes one shift and one bitwise OR.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for position in reversed(range(bisect_right(sorted_lengths, capacity))):
        length = sorted_lengths[position]
        for _ in range(length_counts[length]):
            new_sums = (sums | sums << length) & capacity_mask
            if new_sums == sums:
                break
            history.append((length, sums))
            sums = new_sums
        if sums >> capacity:
            break

    remaining, subset = sums.bit_length() - 1, []
    for length, prev_sums in reversed(history):
        if not prev_sums >> remaining & 1:
            subset.append(length)
            remaining -= length
    return subset


def _places(bins: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id and offset within the bin, ordered by ascending piece length."""
    bins = list(bins)
    lengths, sizes = np.concatenate(bins), [len(lengths) for lengths in bins]
    bin_ids = np.repeat(np.arange(len(bins)), sizes)
    starts = lengths_to_offsets(lengths)[:-1]
    by_length = np.argsort(lengths, kind="stable")
    return (
        bin_ids[by_length],
        (starts - starts[lengths_to_offsets(sizes)[bin_ids]])[by_length],
    )
