"""Text utilities for Spark tasks: size-bounded chunking, word tokenization and derived columns."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    octet_length,
    row_number,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmill.llm.arrays import (
    sliding_byte_view,
    binary_array,
    lengths_to_offsets,
    mix_hashes,
    expand_ranges,
)

CHUNK_BYTES = 2**20


def word_table(separators: str, lower: bool) -> bytes:
    """Build a byte translation table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


SPACED = word_table(string.whitespace, lower=False)
SPACED_LOWER = word_table(string.whitespace, lower=True)


class Words:
    """Tokenized UTF-8 texts, with words indexed across all texts. Text ``t`` has words ``first[t]:first[t + 1]``."""

    def __init__(self, texts: Sequence[bytes], table: bytes):
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(table), np.uint8
        )
        self._inside = self.data != ord(" ")
        edges = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def hashes(self, word_indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hash each selected word in full, eight bytes at a time. Hashes can collide, so matches must be verified."""
        starts = self.starts[word_indices]
        uint64_values = sliding_byte_view(self.data, "<u8")
        lengths = self.ends[word_indices] - starts
        unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        heads = uint64_values[starts]
        tails = uint64_values[starts + np.maximum(lengths - 8, 0)]
        is_long = lengths > 16
        n_inner = (lengths[is_long] - 9) // 8
        offsets = 8 * expand_ranges(np.ones_like(n_inner), n_inner)
        inner_hashes = mix_hashes(
            uint64_values[np.repeat(starts[is_long], n_inner) + offsets],
            offsets.astype(np.uint64),
        )
        tails[is_long] += np.add.reduceat(
            inner_hashes, lengths_to_offsets(n_inner)[:-1]
        )
        return mix_hashes(
            heads << unused_bits, tails << unused_bits, lengths.astype(np.uint64)
        )

    @cached_property
    def joined(self) -> tuple[bytes, np.ndarray]:
        """All words concatenated with one space after each, and the word offsets into that string."""
        keep_mask = self._inside.copy()
        keep_mask[self.ends] = True
        return self.data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words. Two words share an id if and only if they are equal."""
        joined, bounds = self.joined
        return (
            binary_array(np.frombuffer(joined, np.uint8), np.diff(bounds))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def phrases(
        self, start_indices: np.ndarray, n_words: np.ndarray | int
    ) -> list[bytes]:
        """Return the n-grams of ``n_words`` words beginning at ``start_indices``, joined by single spaces."""
        joined, bounds = self.joined
        starts = bounds[start_indices].tolist()
        ends = (bounds[start_indices + n_words] - 1).tolist()
        return [joined[start:end] for start, end in zip(starts, ends, strict=True)]


class CachedBroadcast[T]:
    """A broadcast value of bounded size that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "packed" in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        self._broadcast.destroy()


def chunks[T](
    items: Iterable[T], size_func: Callable[[T], int], limit: int = CHUNK_BYTES
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each once its total size reaches or exceeds ``limit``."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += size_func(item)
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def iter_arrow_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    """Yield the rows of Arrow columns as tuples, converting about ``CHUNK_BYTES`` at a time."""
    step = 1 + len(columns[0]) * CHUNK_BYTES // (
        CHUNK_BYTES + sum(column.nbytes for column in columns)
    )
    for start in range(0, len(columns[0]), step):
        yield from zip(
            *(column.slice(start, step).to_pylist() for column in columns), strict=True
        )


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from iter_arrow_rows(batch.columns)


def iter_batch_chunks(
    batch: pa.RecordBatch, column_idx: int = 0, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice a batch using ``chunks``, sizing each row by the length of its value in a binary or list column."""
    column, start = batch.column(column_idx), 0
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    for chunk in chunks(lengths.fill_null(0).to_pylist(), int, limit):
        yield batch.slice(start, len(chunk))
        start += len(chunk)


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_text_columns(
    docs: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns in ``ddl`` using ``func(texts, *extra_cols)``, which returns one tuple per text in a chunk.

    Only the text and ``extra_cols`` are sent to Python, and only once, even if the new columns are later filtered on.
    """
    schema = arrow_schema(ddl)
    result_type = pa.struct(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        row_chunks = chunks(iter_arrow_rows(columns), lambda row: len(row[0]))
        return pa.concat_arrays(
            [
                pa.array(func(*zip(*chunk, strict=True)), result_type)
                for chunk in row_chunks
            ]
        )

    result = arrow_udf(apply, StructType.fromDDL(ddl)).asNondeterministic()(
        text_bytes(), *extra_cols
    )
    temp_col = unused_column_name(docs)
    return (
        docs.withColumn(temp_col, result)
        .withColumns({field: col(temp_col)[field] for field in schema.names})
        .drop(temp_col)
    )


def with_chunk_columns(
    df: DataFrame, func: Callable[..., list], ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``ddl`` using ``func``, which maps a chunk of ``inputs`` to Arrow arrays.

    Use this when the output is larger than the text, as results are emitted per chunk rather than per batch. The first
    input determines the chunk size. All columns pass through Python, so select only the required ones first.
    """
    new_fields = StructType.fromDDL(ddl)
    temp_cols = [f"{unused_column_name(df)}{i}" for i in range(len(inputs))]
    input_df = df.withColumns(dict(zip(temp_cols, inputs, strict=True))).drop(
        *new_fields.names
    )
    positional_df = input_df.toDF(*(f"_{i}" for i in range(len(input_df.columns))))
    n_passthrough = len(input_df.columns) - len(inputs)
    schema = StructType([*positional_df.schema[:n_passthrough], *new_fields])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_chunks(batch, n_passthrough):
                yield pa.record_batch(
                    [
                        *chunk.columns[:n_passthrough],
                        *func(*chunk.columns[n_passthrough:]),
                    ],
                    schema.names,
                )

    return positional_df.mapInArrow(apply, schema).toDF(
        *input_df.columns[:n_passthrough], *new_fields.names
    )


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    func: Callable[..., Iterable[tuple]],
    ddl: str,
    how: str = "left",
) -> DataFrame:
    """Like ``with_text_columns``, but also pass ``func`` each document's list of ``finding`` values, or None.

    Findings are collected into one list per ``doc_id``, so their number must be bounded by the document length.
    """
    join_key = unused_column_name(docs)
    findings_by_doc = findings.groupBy(col("doc_id").alias(join_key)).agg(
        collect_list("finding").alias(f"{join_key}list")
    )
    joined = docs.join(findings_by_doc, col("doc_id") == col(join_key), how)
    return with_text_columns(joined, func, ddl, col(f"{join_key}list")).drop(
        *findings_by_doc.columns
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the lexicographically greatest text. All rows with a null id are kept.

    The ids are checked first to avoid shuffling the texts in the common case where they are already unique.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    rank_col = unused_column_name(docs)
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    deduplicated = (
        docs_with_id.withColumn(rank_col, rank).where(col(rank_col) == 1).drop(rank_col)
    )
    return deduplicated.union(docs.where(col("doc_id").isNull()))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as bytes from rows with a non-null id."""
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_bytes().alias("text")
    )


def replace_spans[T: (str, bytes)](
    text: T, starts: Iterable[int], ends: Iterable[int], replacement: T
) -> T:
    """Replace each span of ``text`` with ``replacement``. Spans must be sorted and non-overlapping."""
    return replacement.join(
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    )
