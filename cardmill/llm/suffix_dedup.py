"""Remove long exact duplicate substrings across documents using sharded, size-tiered suffix arrays.

Documents are split into segments and routed to shards in a single shuffle (``suffix_routing``). Each shard builds a
suffix array per incoming batch, merge-scans it against the existing levels, then adds it to them (``suffix_levels``).
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from math import ceil
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    make_valid_utf8,
    shiftleft,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardmill.llm.arrays import binary_parts, union_spans_by_group, union_spans
from cardmill.llm.blocks import BLOCK_SCHEMA, Sharding, checkpoint_phase
from cardmill.llm.suffix_levels import SEGMENT_SCHEMA, Level, TieredSuffixArrays
from cardmill.llm.suffix_routing import Routing
from cardmill.llm.texts import (
    iter_batch_rows,
    select_texts_with_id,
    deduplicate_by_id,
    text_bytes,
    total_bytes,
    with_findings,
    replace_spans,
)
from cardmill.sources.folders import find_files

MATCH_LENGTH = 50
SHARD_BYTES = 2**22
BATCH_BYTES = 2**22

_FINDING_TYPES = {
    **dict.fromkeys(["doc_id", "start", "end"], pa.int64()),
    **{
        "route": pa.int32(),
        "level": pa.string(),
        "segments": pa.binary(),
        "suffixes": pa.binary(),
    },
}
_FINDINGS_SCHEMA = from_arrow_schema(pa.schema(_FINDING_TYPES))
_ROUTING_SCHEMA = "match_length int, n_shards int, bitmaps array<array<long>>"
_DEDUP_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    match_length: int = MATCH_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Remove every substring of ``match_length`` bytes that also occurs in a document with a smaller id.

    Matching is exact and runs on the UTF-8 bytes of the original input. Substrings repeated only within one document
    are kept. See ``remove_spans`` for the output columns. Each shard handles the windows of about ``shard_bytes`` of
    text and indexes ``batch_bytes`` at a time; neither setting affects the result.

    Rows are first deduplicated by id, keeping the lexicographically greatest text. Rows with a null id are returned
    unchanged, as are texts that are null, empty or shorter than ``match_length``.
    """
    docs = deduplicate_by_id(docs)
    texts = select_texts_with_id(docs)
    n_shards = max(
        ceil(total_bytes(docs) / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    routing = Routing(match_length, n_shards).balanced_for(texts, shard_bytes)
    return remove_spans(
        docs,
        checkpoint_phase(
            _search_shards(texts, routing, batch_bytes).select("doc_id", "start", "end")
        ),
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove possibly overlapping byte spans ``(doc_id, start, end)`` from the documents.

    Adds ``n_bytes``, ``n_removed``, the merged ``removed_spans``, the remaining bytes as ``kept``, and ``kept_text``,
    in which partial characters left at span boundaries are replaced with U+FFFD.
    """
    packed_spans = spans.select(
        "doc_id", (shiftleft("start", 32) + col("end")).alias("finding")
    )
    result = with_findings(docs, packed_spans, _cut, _DEDUP_RESULT_SCHEMA).withColumn(
        "kept", coalesce("kept", text_bytes())
    )
    return result.withColumn("kept_text", make_valid_utf8(col("kept").cast("string")))


class SuffixIndex:
    """A persistent, incremental suffix index that adds new batches without re-sorting earlier ones.

    Set ``n_shards`` to the final corpus size divided by ``SHARD_BYTES``. The first batch fixes the shard count, match
    length and hot buckets. Each batch writes only the levels it created, merged or modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n_shards: int,
        match_length: int = MATCH_LENGTH,
    ):
        self._spark = spark
        self._folder = folder
        self._plain_routing = Routing(match_length, n_shards)

    def add(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch (numbered consecutively from 0) and return the duplicate spans found, for ``remove_spans``.

        Spans can refer to earlier batches if this batch contains smaller ids. The call is idempotent: a batch that
        is already stored is not indexed again, so an interrupted job can safely be rerun.
        """
        if not self._stored(f"batch-{batch_id}"):
            texts = select_texts_with_id(deduplicate_by_id(docs))
            levels = self.levels(batch_id - 1) if batch_id else None
            self._store(
                _search_shards(
                    texts, self._routing(texts), BATCH_BYTES, levels, str(batch_id)
                ),
                f"batch-{batch_id}",
            )
        return (
            self._batches(batch_id)
            .where(col("level").isNull())
            .select("doc_id", "start", "end")
        )

    def levels(self, batch_id: int) -> DataFrame:
        """Return each shard's levels after a batch. Level names are prefixed with the batch that wrote them."""
        level_names = (
            self._batches(batch_id)
            .where(col("level").isNotNull())
            .select("route", "level")
        )
        source_batch_ids = [
            row[0]
            for row in level_names.select(substring_index("level", "/", 1))
            .distinct()
            .collect()
        ]
        stored_levels = self._batches(*source_batch_ids or [batch_id]).where(
            col("segments").isNotNull()
        )
        return stored_levels.join(level_names, ["route", "level"], "left_semi").select(
            "route", "level", "segments", "suffixes"
        )

    def _routing(self, texts: DataFrame) -> Routing:
        if not self._stored("routing"):
            bytes_per_shard = max(
                total_bytes(texts) // self._plain_routing.n_shards, 2**16
            )
            routing = self._plain_routing.balanced_for(texts, bytes_per_shard)
            row = (
                routing.match_length,
                routing.n_shards,
                [bitmap.tolist() for bitmap in routing.crowded],
            )
            self._store(self._spark.createDataFrame([row], _ROUTING_SCHEMA), "routing")
        stored_row = self._spark.read.parquet(self._stored("routing")).first()
        return Routing(
            stored_row.match_length,
            stored_row.n_shards,
            tuple(map(np.array, stored_row.bitmaps)),
        )

    def _batches(self, *batch_ids: int | str) -> DataFrame:
        paths = [self._stored(f"batch-{batch_id}") for batch_id in batch_ids]
        if not all(paths):
            raise ValueError(
                f"batch {batch_ids[paths.index(None)]} has not been added to {self._folder}"
            )
        return self._spark.read.schema(_FINDINGS_SCHEMA).parquet(*paths)

    def _store(self, df: DataFrame, name: str) -> None:
        df.write.parquet(f"{self._folder}/{name}/{uuid.uuid4().hex}")

    def _stored(self, name: str) -> str | None:
        markers = find_files(self._spark, self._folder, f"{name}/*/_SUCCESS")
        return markers[0].removesuffix("/_SUCCESS") if markers else None


def _search_shards(
    texts: DataFrame,
    routing: Routing,
    batch_bytes: int,
    levels: DataFrame | None = None,
    store_as: str | None = None,
) -> DataFrame:
    """Return ``_FINDINGS_SCHEMA`` rows: duplicate spans and, if ``store_as`` is set, each shard's final levels."""
    sharding = Sharding(SEGMENT_SCHEMA, routing.n_shards)
    blocks = texts.mapInArrow(
        lambda batches: sharding.send(_records(batches, routing)), BLOCK_SCHEMA
    )
    options = {
        "sharding": sharding,
        "length": routing.match_length,
        "batch_bytes": batch_bytes,
        "store_as": store_as,
    }
    return sharding.deliver(blocks, levels).mapInArrow(
        partial(_index_shards, **options), _FINDINGS_SCHEMA
    )


def _records(
    batches: Iterator[pa.RecordBatch], routing: Routing
) -> Iterator[pa.RecordBatch]:
    """Yield a task's segments for the shuffle.

    Known duplicate spans are sent to arbitrary shards in the same schema, with empty text and their length in ``reach``.
    """
    for segments, duplicates in routing.segments(batches):
        yield segments.select(SEGMENT_SCHEMA.names)
        doc_ids, starts, reach = (
            duplicates[name].to_numpy() for name in ("doc_id", "offset", "reach")
        )
        doc_ids, starts, ends = union_spans_by_group(
            doc_ids, starts, starts + binary_parts(duplicates["text"])[1] + reach
        )
        shards = (doc_ids + starts + np.arange(len(starts))) % routing.n_shards
        empty_texts = [b""] * len(starts)
        yield pa.record_batch(
            [
                shards,
                doc_ids,
                starts,
                np.zeros_like(starts),
                empty_texts,
                ends - starts,
            ],
            SEGMENT_SCHEMA,
        )


def _index_shards(
    batches: Iterator[pa.RecordBatch],
    sharding: Sharding,
    length: int,
    batch_bytes: int,
    store_as: str | None,
) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(iter_batch_rows(batches), itemgetter(0)):
        suffix_arrays = TieredSuffixArrays(length)
        for is_stored, group in groupby(rows, lambda row: row[1] is None):
            if is_stored:
                levels = (Level.from_blocks(*row[2:]) for row in group)
                suffix_arrays.levels = sorted(
                    levels, key=attrgetter("size_class"), reverse=True
                )
                continue
            for records in sharding.receive(map(itemgetter(1), group), batch_bytes):
                doc_ids, starts, reach = (
                    records[name].to_numpy() for name in ("doc_id", "offset", "reach")
                )
                is_duplicate = binary_parts(records["text"])[1] == 0
                yield _build_findings_batch(
                    doc_id=doc_ids[is_duplicate],
                    start=starts[is_duplicate],
                    end=(starts + reach)[is_duplicate],
                )
                if not is_duplicate.all():
                    doc_ids, starts, ends = suffix_arrays.add(
                        records.filter(~is_duplicate)
                    )
                    yield _build_findings_batch(doc_id=doc_ids, start=starts, end=ends)
        for level_idx, level in enumerate(suffix_arrays.levels if store_as else []):
            segments, suffixes = (None, None) if level.stored_as else level.to_blocks()
            name = level.stored_as or f"{store_as}/{level_idx}"
            yield _build_findings_batch(
                route=[shard], level=[name], segments=[segments], suffixes=[suffixes]
            )


def _build_findings_batch(**columns: np.ndarray | list) -> pa.RecordBatch:
    """Build a ``_FINDINGS_SCHEMA`` batch from the given columns, filling the rest with nulls."""
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return pa.record_batch(
        [columns.get(name, nulls) for name in _FINDING_TYPES], pa.schema(_FINDING_TYPES)
    )


def _cut(texts: list[bytes], packed_spans: list[list[int] | None]) -> Iterator[tuple]:
    for text, packed in zip(texts, packed_spans, strict=True):
        if not packed:
            yield len(text), 0, [], None
            continue
        starts, ends = (
            column.tolist() for column in union_spans(*np.divmod(packed, 2**32))
        )
        remaining = replace_spans(text, starts, ends, b"")
        yield len(text), len(text) - len(remaining), list(
            zip(starts, ends, strict=True)
        ), remaining
