"""Write documents as packed token id matrices that can be memory-mapped for training."""

import hashlib
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardmill.llm.arrays import lengths_to_offsets
from cardmill.llm.texts import (
    CachedBroadcast,
    arrow_schema,
    iter_batch_rows,
    chunks,
    text_bytes,
)
from cardmill.llm.tokens import Encoder, Piece
from cardmill.sources.folders import (
    to_arrow_uri,
    get_qualified_uri,
    make_folder,
    new_file,
    open_file,
)
from cardmill.sources.tables import write_table

SEQUENCE_LENGTH = 2048
IDS_PER_MATRIX = 2**23

_IDS_PER_PIECE_RECORD = 32
_SEGMENT_SCHEMA = "doc_id long, piece int, start long, length long, matrix string, segment int, row int, offset int"


class FreeSpaceTree:
    """Segment tree that indexes open bins by free space. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._n_leaves = 2 ** capacity.bit_length()
        self._greatest = [0] * (2 * self._n_leaves)
        self._bins = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return ``(bin_id, free_space)``, or None if no bin has room."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._n_leaves
        if len(self._bins[free_space]) == 1:
            self._set_leaf(free_space, 0)
        return self._bins[free_space].pop(), free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._n_leaves + free_space
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            node, value = node // 2, max(value, self._greatest[node ^ 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces, longest first, into the fullest bin that has room, and return each piece's bin and offset."""
    tree, n_bins = FreeSpaceTree(capacity), 0
    bins, offsets = np.empty((2, len(lengths)), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    for piece_no, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        bin_id, free_space = tree.take_tightest(length) or (n_bins, capacity)
        n_bins += bin_id == n_bins
        bins[piece_no], offsets[piece_no] = bin_id, capacity - free_space
        tree.add(bin_id, free_space - length)
    return bins, offsets


def write_token_matrices(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    pad_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    ids_per_matrix: int = IDS_PER_MATRIX,
) -> DataFrame:
    """Tokenize and pack all documents into a new folder, and return the segments table. No shuffle is needed.

    Only documents longer than a row are split, and none is truncated. Each task packs about ``ids_per_matrix`` ids at a
    time using best-fit decreasing, breaking ties by input order, and writes three NumPy files to ``matrices``:

    - ``<matrix>.ids.npy``: rows of ``sequence_length`` ids, padded with ``pad_id``.
    - ``<matrix>.cu_seqlens.npy``: cumulative segment lengths in row-major order, as expected by attention over packed
      sequences. A row's padding is a separate segment.
    - ``<matrix>.resets.npy``: one bit per token, set where the position resets to 0; see ``position_ids``.

    The Parquet table ``segments`` records each piece's location: ``doc_id``, ``piece``, ``start`` within its document,
    ``length``, ``matrix``, ``segment``, ``row`` and ``offset``. It is committed last and only the matrices it references
    are valid, so orphaned files from failed tasks are harmless. Every input row is a document, even with a null or
    duplicate id. A null or empty text encodes to just the EOS token, and empty input produces no matrices.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    matrices_uri = to_arrow_uri(make_folder(docs.sparkSession, f"{folder}/matrices"))
    broadcast = CachedBroadcast(docs.sparkSession, encoder)
    schema = arrow_schema(_SEGMENT_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_pieces = broadcast.value.pieces(iter_batch_rows(batches), sequence_length)
        piece_chunks = chunks(
            all_pieces,
            lambda piece: len(piece.ids) + _IDS_PER_PIECE_RECORD,
            ids_per_matrix,
        )
        for chunk_no, pieces in enumerate(piece_chunks):
            lengths = np.array([len(piece.ids) for piece in pieces])
            rows, offsets = best_fit_decreasing(lengths, sequence_length)
            flat_offsets = rows * sequence_length + offsets
            arrays = _build_matrix_arrays(
                pieces, flat_offsets, lengths, sequence_length, pad_id
            )
            matrix_name = _save_matrix(
                arrays,
                matrices_uri,
                f"{TaskContext.get().partitionId():06d}-{chunk_no:04d}",
            )
            doc_ids, piece_nos, starts, _ = zip(*pieces, strict=True)
            segment_nos = np.searchsorted(arrays["cu_seqlens"], flat_offsets)
            columns = [
                doc_ids,
                piece_nos,
                starts,
                lengths,
                [matrix_name] * len(pieces),
                segment_nos,
                rows,
                offsets,
            ]
            yield pa.record_batch(columns, schema=schema)

    segments = docs.select(col("doc_id").cast("long"), text_bytes()).mapInArrow(
        write_partition, _SEGMENT_SCHEMA
    )
    return write_table(segments, f"{folder}/segments")


def read_token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the segments table and add each piece's ``ids`` and ``ids_crc32``, sliced at the stored ``cu_seqlens``.

    The checksum treats ids as little-endian 32-bit integers. Reading fails if the files are inconsistent with the table.
    """
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")
    matrices_uri = to_arrow_uri(get_qualified_uri(spark, f"{folder}/matrices"))

    def read_matrix(table: pa.Table) -> pa.Table:
        matrix_name = table["matrix"][0].as_py()
        segment_nos = table["segment"].to_numpy()
        ids, cu_seqlens, resets = (
            _load(f"{matrices_uri}/{matrix_name}.{suffix}.npy")
            for suffix in ("ids", "cu_seqlens", "resets")
        )
        reset_offsets = np.flatnonzero(
            np.unpackbits(resets, axis=1, count=ids.shape[1])
        )
        lengths = np.diff(cu_seqlens)[segment_nos]
        if not np.array_equal(reset_offsets, cu_seqlens[:-1]) or not np.array_equal(
            lengths, table["length"].to_numpy()
        ):
            raise ValueError(
                f"the files of matrix {matrix_name} contradict the table of segments"
            )
        pieces = [ids.ravel()[cu_seqlens[i] : cu_seqlens[i + 1]] for i in segment_nos]
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths),
            np.concatenate(pieces, dtype=np.int32, casting="unsafe"),
        )
        checksums = pa.array(
            [zlib.crc32(piece.astype("<u4")) for piece in pieces], pa.int64()
        )
        return table.append_column("ids", id_lists).append_column(
            "ids_crc32", checksums
        )

    # Set the partition count explicitly: the table is tiny compared to the files, so AQE must not coalesce by its size.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    by_matrix = segments.repartition(n_partitions, "matrix").groupBy("matrix")
    return by_matrix.applyInArrow(
        read_matrix, f"{_SEGMENT_SCHEMA}, ids array<int>, ids_crc32 long"
    )


def position_ids(resets: np.ndarray, sequence_length: int) -> np.ndarray:
    """Compute each token's position within its segment from any rows of a ``resets`` file."""
    columns = np.arange(sequence_length)
    reset_offsets = np.unpackbits(resets, axis=1, count=sequence_length) * columns
    return columns - np.maximum.accumulate(reset_offsets, axis=1)


def _build_matrix_arrays(
    pieces: Sequence[Piece],
    flat_offsets: np.ndarray,
    lengths: np.ndarray,
    width: int,
    pad_id: int,
) -> dict[str, np.ndarray]:
    ids = np.full(
        (flat_offsets.max() // width + 1, width), pad_id, dtype=pieces[0].ids.dtype
    )
    for offset, piece in zip(flat_offsets, pieces, strict=True):
        ids.ravel()[offset : offset + len(piece.ids)] = piece.ids
    cu_seqlens = np.unique(
        np.concatenate([flat_offsets, flat_offsets + lengths, [ids.size]])
    )
    resets = np.zeros(ids.shape, dtype=bool)
    resets.ravel()[cu_seqlens[:-1]] = True
    return {
        "ids": ids,
        "cu_seqlens": cu_seqlens.astype(np.int32),
        "resets": np.packbits(resets, axis=1),
    }


def _save_matrix(arrays: dict[str, np.ndarray], folder: str, prefix: str) -> str:
    """Save a matrix with a content hash in its name, so task attempts with different input never mix their files."""
    digest = hashlib.sha256()
    for array in arrays.values():
        digest.update(array)
    matrix_name = f"{prefix}-{digest.hexdigest()[:16]}"
    for suffix, array in arrays.items():
        with new_file(f"{folder}/{matrix_name}.{suffix}.npy") as file:
            np.save(file, array)
    return matrix_name


def _load(uri: str) -> np.ndarray:
    with open_file(uri) as file:
        return np.load(file)
