"""Align the output of two tokenizers on the same texts, for cross-tokenizer model distillation.

The byte offsets where a token of A and a token of B both end split a text into *groups*, each covering the same bytes
in both tokenizations. Two tokens with the same end offset form a *link*. Link counts over a corpus show which token id
of A best matches each token id of B.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from cardmill.llm.arrays import (
    binary_array,
    binary_parts,
    lengths_to_offsets,
    list_array,
    segment_sums,
    expand_ranges,
)
from cardmill.llm.sentence_pieces import PieceModel
from cardmill.llm.texts import (
    CachedBroadcast,
    iter_batch_chunks,
    text_bytes,
    unused_column_name,
    with_chunk_columns,
)
from cardmill.llm.tokens import Encoder

_ALIGNMENT_SCHEMA = "a_ids binary, a_closes binary, n_a long, b_ids binary, b_closes binary, n_b long, n_groups long"
ALIGNMENT_COLUMNS = tuple(column.split()[0] for column in _ALIGNMENT_SCHEMA.split(","))

# Bytes of text covered by the end-offset dictionaries at a time, which bounds their size regardless of text length.
_WINDOW_BYTES = 2**13
# Packed bytes to unpack at a time. Unpacking and formatting ids expands them to tens of times their packed size.
_UNPACKED_BYTES = 2**17


def align_tokens(
    docs: DataFrame, tokenizer_a: Encoder, tokenizer_b: PieceModel
) -> DataFrame:
    """Add the ``ALIGNMENT_COLUMNS`` for each text: ``n_groups`` and three columns per tokenizer.

    ``n_a`` is A's token count, ``a_ids`` stores its ids as little-endian 2-byte integers (4-byte for larger
    vocabularies), and ``a_closes`` is a bitmask, most significant bit first, marking the last token of each group.
    This uses a quarter of the memory of arrays; ``groups_as_array`` and ``groups_as_string`` unpack it on demand.

    B prepends a space to the text, so A's input gets one too. A text has no tokens if it is null or empty, or if either
    tokenization does not decode to exactly that space plus the text. Rows are aligned independently, including
    duplicates. No shuffle is needed, and empty input gives an empty result.
    """
    broadcast = CachedBroadcast(
        docs.sparkSession, (tokenizer_a, tokenizer_a.spellings(), tokenizer_b)
    )
    return with_chunk_columns(
        docs,
        lambda texts: _align_chunk(texts.to_pylist(), *broadcast.value),
        _ALIGNMENT_SCHEMA,
        text_bytes(),
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count links across all rows, returning ``n_links`` and ``is_best`` per ``(a_id, b_id)`` pair.

    ``is_best`` marks the most frequent ``a_id`` for each ``b_id``, including ties. Counts are pre-aggregated before the
    shuffle. One token of a link is a suffix of the other, so the vocabularies bound the result size for any corpus.
    """
    partial_counts = aligned.select(*ALIGNMENT_COLUMNS).mapInArrow(
        _sum_links, "a_id int, b_id int, n_links long"
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("n_links").alias("n_links")
    )
    return counts.withColumn(
        "is_best", expr("n_links = max(n_links) OVER (PARTITION BY b_id)")
    )


def score_links(
    aligned: DataFrame, link_counts: DataFrame, max_pairs: int = 2**22
) -> DataFrame:
    """Add each row's link count (``n_links``), best-link count (``n_best``) and summed link frequency (``count_sum``).

    ``link_counts`` is the output of ``count_links`` for this or another dataset; missing pairs count 0 and are not best.
    It is broadcast, and a ValueError is raised if it exceeds ``max_pairs`` rows. Two vocabularies produce at most two
    pairs per byte of their entries, so the default covers a combined vocabulary size of 2 MB.
    """
    table = (
        link_counts.select("a_id", "b_id", "n_links", "is_best")
        .limit(max_pairs + 1)
        .toArrow()
    )
    if len(table) > max_pairs:
        raise ValueError(
            f"the vocabularies link over {max_pairs} pairs of ids; raise max_pairs"
        )
    a_ids, b_ids, n_links, is_best = (column.to_numpy() for column in table.columns)
    # get_indexer returns -1 for a missing pair, which selects the defaults appended here.
    lookup = (
        pd.Index(_pair_keys(a_ids, b_ids)),
        np.append(is_best, False),
        np.append(n_links, 0),
    )
    broadcast = CachedBroadcast(aligned.sparkSession, lookup)
    score_fields = ["n_links", "n_best", "count_sum"]

    def score_chunk(chunk: pa.RecordBatch) -> pa.Array:
        (pair_index, *metrics), (keys, n_keys) = broadcast.value, _extract_links(chunk)
        indices = pair_index.get_indexer(keys)
        return pa.StructArray.from_arrays(
            [n_keys, *(segment_sums(metric[indices], n_keys) for metric in metrics)],
            score_fields,
        )

    temp_col = unused_column_name(aligned)
    scores = _apply_alignment_udf(
        score_chunk, ", ".join(f"{field} long" for field in score_fields)
    )
    return (
        aligned.withColumn(temp_col, scores)
        .withColumns({field: col(temp_col)[field] for field in score_fields})
        .drop(temp_col)
    )


def groups_as_array() -> Column:
    """Return each row's groups as an array of structs with the token ids of ``a`` and ``b``."""
    return _apply_alignment_udf(
        _list_groups, "array<struct<a: array<int>, b: array<int>>>"
    )


def groups_as_string() -> Column:
    """Format each row's groups as ``a1,a2|b1;a3|b2,b3`` with decimal ids, or as an empty string if it has none."""
    return _apply_alignment_udf(_format_groups, "string")


def common_ends(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Intersect two ascending offset arrays and return the 1-based positions of the common offsets in each."""
    windows = np.arange(0, a_ends.max(initial=0) + _WINDOW_BYTES, _WINDOW_BYTES)
    positions = [[np.empty(0, np.int64)], [np.empty(0, np.int64)]]
    spans = (
        pairwise(np.searchsorted(ends, windows, side="right").tolist())
        for ends in (a_ends, b_ends)
    )
    for (a_start, a_stop), (b_start, b_stop) in zip(*spans, strict=True):
        a_index = dict(
            zip(
                a_ends[a_start:a_stop].tolist(),
                range(a_start + 1, a_stop + 1),
                strict=True,
            )
        )
        b_index = dict(
            zip(
                b_ends[b_start:b_stop].tolist(),
                range(b_start + 1, b_stop + 1),
                strict=True,
            )
        )
        common = sorted(a_index.keys() & b_index.keys())
        for side_positions, index in zip(positions, (a_index, b_index), strict=True):
            side_positions.append(
                np.fromiter(map(index.__getitem__, common), np.int64, len(common))
            )
    return np.concatenate(positions[0]), np.concatenate(positions[1])


def _align_chunk(
    texts: Sequence[bytes],
    tokenizer_a: Encoder,
    a_vocab: pa.Array,
    tokenizer_b: PieceModel,
) -> list[pa.Array]:
    """Compute the ``ALIGNMENT_COLUMNS`` for a chunk. Texts are concatenated, and each ends on a group boundary."""
    prefixed_texts = [b" " + text if text else b"" for text in texts]
    a_encoded = [ids[:-1] for ids in tokenizer_a.encode(prefixed_texts)]
    encodings = [
        (np.concatenate(a_encoded), np.array([len(ids) for ids in a_encoded])),
        tokenizer_b.encode(texts),
    ]

    token_lengths, is_lossless = [], np.ones(len(texts), bool)
    for (ids, counts), vocab in zip(
        encodings, (a_vocab, tokenizer_b.spellings), strict=True
    ):
        data, n_bytes = binary_parts(vocab.take(ids))
        matches_text = pc.equal(
            binary_array(data, segment_sums(n_bytes, counts)),
            pa.array(prefixed_texts, pa.large_binary()),
        )
        is_lossless &= matches_text.to_numpy(zero_copy_only=False)
        token_lengths.append(n_bytes)

    valid_masks = [np.repeat(is_lossless, counts) for _, counts in encodings]
    group_ends = common_ends(
        *(
            np.cumsum(n_bytes[mask])
            for n_bytes, mask in zip(token_lengths, valid_masks, strict=True)
        )
    )
    columns = []
    for (ids, counts), mask, ends, vocab in zip(
        encodings,
        valid_masks,
        group_ends,
        (a_vocab, tokenizer_b.spellings),
        strict=True,
    ):
        columns += _pack_side(
            ids[mask].astype("<u2" if len(vocab) <= 2**16 else "<u4"),
            counts * is_lossless,
            ends,
        )
    return [
        *columns,
        pa.array(
            np.diff(
                np.searchsorted(
                    group_ends[0],
                    lengths_to_offsets(encodings[0][1] * is_lossless),
                    side="right",
                )
            )
        ),
    ]


def _pack_side(
    ids: np.ndarray, counts: np.ndarray, group_ends: np.ndarray
) -> list[pa.Array]:
    """Pack one tokenizer's flattened ids and group end positions into its three alignment columns."""
    is_group_end = np.zeros(len(ids), bool)
    is_group_end[group_ends - 1] = True
    bitmasks = [
        np.packbits(is_group_end[start:end]).tobytes()
        for start, end in pairwise(lengths_to_offsets(counts))
    ]
    packed_ids = binary_array(ids.view(np.uint8), counts * ids.itemsize).cast(
        pa.binary()
    )
    return [packed_ids, pa.array(bitmasks, pa.binary()), pa.array(counts, pa.int64())]


def _unpack_side(chunk: pa.RecordBatch, side: str) -> tuple[np.ndarray, np.ndarray]:
    """Return one tokenizer's ids, flattened across rows, and the number of ids in each group."""
    (data, _), (bitmasks, n_bytes) = (
        binary_parts(chunk[f"{side}_{suffix}"]) for suffix in ("ids", "closes")
    )
    counts = chunk[f"n_{side}"].to_numpy()
    is_group_end = np.unpackbits(bitmasks)[
        expand_ranges(8 * lengths_to_offsets(n_bytes)[:-1], counts)
    ]
    return data.view("<u2" if len(data) == 2 * len(is_group_end) else "<u4"), np.diff(
        np.flatnonzero(is_group_end), prepend=-1
    )


def _extract_links(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair keys of all links and the link count per row. Only the last tokens of a group are linked."""
    last_ids = (
        ids[np.cumsum(sizes) - 1]
        for ids, sizes in (_unpack_side(chunk, side) for side in "ab")
    )
    return _pair_keys(*last_ids), chunk["n_groups"].to_numpy()


def _pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _sum_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_counts = [pd.Series([], np.empty(0, np.int64), np.int64)]
    for batch in batches:
        partial_counts += [
            pd.Series(_extract_links(chunk)[0]).value_counts(sort=False)
            for chunk in iter_batch_chunks(batch)
        ]
        partial_counts = [pd.concat(partial_counts).groupby(level=0).sum()]
    keys = partial_counts[0].index.to_numpy()
    n_links = partial_counts[0].to_numpy()
    yield pa.record_batch(
        {
            "a_id": (keys >> 32).astype(np.int32),
            "b_id": keys.astype(np.int32),
            "n_links": n_links,
        }
    )


def _list_groups(chunk: pa.RecordBatch) -> pa.Array:
    groups = pa.StructArray.from_arrays(
        [list_array(*_unpack_side(chunk, side)) for side in "ab"], ["a", "b"]
    )
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(chunk["n_groups"].to_numpy()), pa.int32()), groups
    )


def _format_groups(chunk: pa.RecordBatch) -> pa.Array:
    (a_ids, a_sizes), (b_ids, b_sizes) = (_unpack_side(chunk, side) for side in "ab")
    n_ids = chunk["n_a"].to_numpy() + chunk["n_b"].to_numpy()
    group_offsets = lengths_to_offsets(a_sizes + b_sizes)
    ids = np.empty(len(a_ids) + len(b_ids), np.int32)
    b_starts = group_offsets[:-1] + a_sizes
    (
        ids[expand_ranges(group_offsets[:-1], a_sizes)],
        ids[expand_ranges(b_starts, b_sizes)],
    ) = (a_ids, b_ids)
    separators = [",", "|", ";", ""]
    sep_indices = np.zeros(len(ids), np.int8)
    (
        sep_indices[b_starts - 1],
        sep_indices[group_offsets[1:] - 1],
        sep_indices[np.cumsum(n_ids)[n_ids > 0] - 1],
    ) = (1, 2, 3)
    formatted_ids = pc.binary_join_element_wise(
        pc.cast(ids, pa.string()), pc.take(separators, sep_indices), ""
    )
    data, n_bytes = binary_parts(formatted_ids)
    return binary_array(data, segment_sums(n_bytes, n_ids)).cast(pa.string())


def _apply_alignment_udf(
    function: Callable[[pa.RecordBatch], pa.Array], result_type: str
) -> Column:
    """Apply ``function`` to the ``ALIGNMENT_COLUMNS`` as an Arrow UDF, one chunk of rows at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        chunks = iter_batch_chunks(
            pa.record_batch([*columns], ALIGNMENT_COLUMNS), limit=_UNPACKED_BYTES
        )
        return pa.concat_arrays(list(map(function, chunks)))

    return arrow_udf(apply, result_type)(*ALIGNMENT_COLUMNS)
