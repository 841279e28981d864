"""Small vectorised building blocks for the work inside tasks."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix_hashes(first: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """Hash equally shaped ``uint64`` arrays element by element into one; their order matters."""
    hashes = first * _HASH_MULTIPLIERS[0]
    for values in more:
        hashes ^= hashes >> 29
        hashes += values
        hashes *= _HASH_MULTIPLIERS[0]
    hashes ^= hashes >> 32
    hashes *= _HASH_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A view of bytes whose element ``i`` is the value of type ``dtype`` that starts at byte ``i``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start .. start + length``, range after range."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    begins = np.ones(len(columns[0]), dtype=bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return begins


def union_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal spans that half-open spans cover, in order. Spans that touch are joined."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap = np.ones(len(starts) + 1, dtype=bool)
    gap[1:-1] = starts[1:] > ends[:-1]
    return starts[gap[:-1]], ends[gap[1:]]


def union_spans_by_group(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """``union_spans`` for each owner on its own, as owners, starts and ends. Positions must be below 2**32."""
    names, numbers = np.unique(owners, return_inverse=True)
    starts, ends = union_spans((numbers << 32) + starts, (numbers << 32) + ends)
    return names[starts >> 32], starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def split_by_group(owners: np.ndarray, values: list, n_owners: int) -> list[list]:
    """Cut ``values``, which are sorted by their ``owners``, into one list for each of the owners from 0."""
    return [
        values[start:end]
        for start, end in pairwise(np.searchsorted(owners, np.arange(n_owners + 1)))
    ]


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Byte strings that lie end to end in ``data`` as an Arrow array, without copying them."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths))
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(data)]
    )


def binary_parts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``binary_array``."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Lists of whole numbers that lie end to end in ``values`` as an Arrow array of type ``array<int>``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()),
        values.astype(np.int32, copy=False),
    )


def list_parts(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``list_array``. A null list counts as empty."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of the lists that lie end to end in ``values``."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])
