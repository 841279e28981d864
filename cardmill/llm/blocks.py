"""Shuffle large numbers of small records as compressed columnar blocks.

Substring search emits a record every few words. As Spark rows, these would be several times the size of their payload,
so each task packs records with the same destination into a single ``(route, block)`` row before the shuffle.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import ceil
from operator import attrgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardmill.llm.arrays import is_run_start, binary_array, binary_parts
from cardmill.llm.texts import chunks, iter_arrow_rows
from cardmill.workspace import scratch_table

BLOCK_SCHEMA = "route int, block binary"

_BUFFER_BYTES = 2**25
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def compress_batch(batch: pa.RecordBatch) -> bytes:
    """Compress a batch of non-null integer and ``large_binary`` columns. Integers use byte-stream-split encoding."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    buffers = [len(batch).to_bytes(4, "little")]
    for column in batch.columns:
        data, integers = (
            binary_parts(column)
            if pa.types.is_large_binary(column.type)
            else (b"", column.to_numpy())
        )
        for part in (
            integers.view(np.uint8).reshape(-1, integers.itemsize).T.ravel(),
            data,
        ):
            buffers += [
                compressor.compress(part),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*buffers, compressor.flush()])


def decompress_batch(block: bytes, schema: pa.Schema) -> pa.RecordBatch:
    n_records = int.from_bytes(block[:4], "little")
    columns = []
    remaining = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(block[4:]), np.uint8
    )
    for field in schema:
        is_binary = pa.types.is_large_binary(field.type)
        dtype = np.dtype(np.int64 if is_binary else field.type.to_pandas_dtype())
        byte_streams, remaining = np.split(remaining, [n_records * dtype.itemsize])
        integers = (
            np.stack(byte_streams.reshape(dtype.itemsize, n_records), axis=1)
            .ravel()
            .view(dtype)
        )
        data, remaining = np.split(remaining, [integers.sum() if is_binary else 0])
        columns.append(binary_array(data, integers) if is_binary else integers)
    return pa.record_batch(columns, schema=schema)


@dataclass(frozen=True)
class Sharding:
    """Routes records to tasks by their ``shard`` column, whose values are in ``range(n_shards)``.

    Each task partitions its records at most ``fan_out`` ways, because smaller blocks compress poorly. With more shards
    than that, a block covers a bundle of up to ``largest_bundle`` shards, which the receiving task splits without
    another shuffle. Beyond that, records are first shuffled to ranges of bundles, each spread across many tasks.
    """

    schema: pa.Schema
    n_shards: int
    fan_out: int = 4096
    largest_bundle: int = 64

    def send(self, records: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack records into ``BLOCK_SCHEMA`` rows. Runs inside a task."""
        return self._split(records, self._range_widths()[0])

    def deliver(
        self, blocks: DataFrame, side_rows: DataFrame | None = None
    ) -> DataFrame:
        """Shuffle blocks so that each shard's blocks are contiguous in one partition, with the shard ID as ``route``.

        ``side_rows`` are additional rows with a ``route`` but no block. They sort before that shard's blocks.
        """
        widths = self._range_widths()
        for width in widths[1:]:
            blocks = self._shuffle(blocks).mapInArrow(
                partial(self._split_again, width=width), BLOCK_SCHEMA
            )
        rows = self._shuffle(
            blocks
            if side_rows is None
            else blocks.unionByName(side_rows, allowMissingColumns=True)
        )
        return (
            rows
            if widths[-1] == 1
            else _partition_by_route(
                rows.mapInArrow(partial(self._split_again, width=1), rows.schema)
            )
        )

    def receive(
        self, blocks: Iterable[bytes], batch_bytes: int
    ) -> Iterator[pa.RecordBatch]:
        """Decompress blocks into record batches. Runs inside a task."""
        for batches in chunks(
            (decompress_batch(block, self.schema) for block in blocks),
            attrgetter("nbytes"),
            batch_bytes,
        ):
            yield _concat_and_release(batches)

    def _range_widths(self) -> list[int]:
        """Return the shards per block for each shuffle, using the fewest shuffles. The last is the bundle size."""
        n_hops = next(
            n_hops
            for n_hops in count(1)
            if self.fan_out**n_hops * self.largest_bundle >= self.n_shards
        )
        bundle_size = ceil(self.n_shards / self.fan_out**n_hops)
        hop_fan_out = ceil(ceil(self.n_shards / bundle_size) ** (1 / n_hops))
        return [bundle_size * hop_fan_out**hop for hop in reversed(range(n_hops))]

    def _shuffle(self, blocks: DataFrame) -> DataFrame:
        spark = blocks.sparkSession
        bundle_size = self._range_widths()[-1]
        max_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        bundle_id = expr(f"int(route div {bundle_size:d})")
        return _partition_by_route(
            blocks.repartitionById(
                min(max_partitions, ceil(self.n_shards / bundle_size)), bundle_id
            )
        )

    def _split(
        self, records: Iterable[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        for batches in chunks(
            filter(len, records), attrgetter("nbytes"), _BUFFER_BYTES
        ):
            yield _pack_by_shard_range(_concat_and_release(batches), width)

    def _split_again(
        self, batches: Iterator[pa.RecordBatch], width: int
    ) -> Iterator[pa.RecordBatch]:
        """Repack blocks into narrower shard ranges, passing rows without a block through unchanged."""
        for batch in batches:
            yield batch.filter(batch["block"].is_null())
            records = (
                decompress_batch(block, self.schema)
                for (block,) in iter_arrow_rows([batch["block"].drop_null()])
            )
            for blocks in self._split(records, width):
                null_columns = [
                    pa.nulls(len(blocks), column.type)
                    for column in batch.columns[blocks.num_columns :]
                ]
                yield pa.record_batch(
                    [*blocks.columns, *null_columns], schema=batch.schema
                )


def _partition_by_route(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions("route", col("block").isNotNull())


def _concat_and_release(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches, clear the input list and release memory that Arrow's pool would otherwise retain."""
    pa.default_memory_pool().release_unused()
    combined = pa.concat_batches(batches)
    batches.clear()
    pa.default_memory_pool().release_unused()
    return combined


def _pack_by_shard_range(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Pack records into one block per range of ``width`` shards, routed by checksum to a shard in that range."""
    range_ids = batch["shard"].to_numpy() // width
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max())), kind="stable"
    )
    run_starts = np.flatnonzero(is_run_start(range_ids[order]))
    blocks = [
        compress_batch(batch.take(indices))
        for indices in np.split(order, run_starts[1:])
    ]
    routes = range_ids[order[run_starts]] * width + [
        zlib.crc32(block) % width for block in blocks
    ]
    return pa.record_batch({"route": routes.astype(np.int32), "block": blocks})


def checkpoint_phase(df: DataFrame) -> DataFrame:
    """Checkpoint a phase's result to a table in shared storage and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return scratch_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
