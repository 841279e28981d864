"""A hidden Markov model for part-of-speech tagging that decodes whole titles to account for neighbouring tags.

Probabilities use add-one (Laplace) smoothing, with K tags and V the number of distinct lower-cased tokens plus one:

- P(tag | previous) = (count(previous, tag) + 1) / (count(previous, any tag) + K), beginning from a start state;
- P(token | tag) = (count(token, tag) + 1) / (count(tag) + V), including for unseen tokens.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    struct,
    zeroifnull,
)

from cardmill.functions.text import tokens
from cardmill.operators.grouping import join_lookup
from cardmill.workspace import materialize

MAX_TAGS = 1000

# Approximate number of matrix cells held in memory while decoding. A single long sequence may exceed it.
_CELLS_PER_STEP = 2**22


def train_markov_model(sequences: DataFrame, path: str) -> None:
    """Write the ``transitions`` and ``emissions`` count tables from equal-length ``tokens`` and ``tags`` arrays."""
    start_state = array(lit(None).cast("string"))
    steps = arrays_zip(
        concat(start_state, "tags").alias("previous"),
        col("tags").alias("tag"),
        "tokens",
    )
    observations = sequences.select(inline(steps)).where(col("tag").isNotNull())
    observations.groupBy("previous", "tag").count().write.parquet(f"{path}/transitions")
    observations.groupBy(lower("tokens").alias("word"), "tag").count().write.parquet(
        f"{path}/emissions"
    )


class MarkovTagger:
    """Finds the most probable tags under a saved model using Viterbi decoding.

    The transition matrix is shipped to every task, so models with more than ``max_tags`` tags are rejected. Emissions
    grow with the vocabulary, so they are joined to the tokens instead.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_tags: int = MAX_TAGS
    ) -> None:
        transitions = spark.read.schema(
            "previous string, tag string, count bigint"
        ).parquet(f"{path}/transitions")
        self._emissions = spark.read.schema(
            "word string, tag string, count bigint"
        ).parquet(f"{path}/emissions")
        pairs = transitions.limit(max_tags * (max_tags + 1) + 1).collect()
        self.tags = sorted({tag for pair in pairs for tag in pair[:2]} - {None})
        if len(self.tags) > max_tags:
            raise ValueError(f"the model at {path} has over {max_tags} tags")

        tag_to_id = {tag: tag_id for tag_id, tag in enumerate([*self.tags, None])}
        counts = np.zeros((len(tag_to_id), len(self.tags)))
        for previous, tag, count in pairs:
            counts[tag_to_id[previous], tag_to_id[tag]] = count
        self._log_transitions = np.log(
            (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
        )
        self._log_unseen = -np.log(
            counts.sum(axis=0) + self._emissions.select("word").distinct().count() + 1
        )

    def tag_titles(self, titles: DataFrame) -> DataFrame:
        """Add the most probable ``tags`` for each ``title``, one per token, and their log probability as ``score``."""
        return self.tag(titles, tokens(col("title")))

    def tag(self, rows: DataFrame, sequence: Column) -> DataFrame:
        """Add the most probable ``tags`` for each row's token ``sequence``, and their log probability as ``score``.

        A null or empty sequence gets no tags and a score of 0. If the model has no tags, both columns are null. Ties
        are broken deterministically.
        """
        if not self.tags:
            return rows.withColumns(
                {
                    "tags": lit(None).cast("array<string>"),
                    "score": lit(None).cast("double"),
                }
            )
        rows = rows.withColumn("_sequence", sequence).drop("tags", "score")
        row = struct(*(rows[i] for i in range(len(rows.columns) - 1))).alias("row")
        # Row IDs are the key for regrouping tokens, so materialize them to keep them stable across task retries.
        indexed = materialize(
            rows.select(monotonically_increasing_id().alias("row_no"), row, "_sequence")
        )
        words = indexed.select("row_no", posexplode("_sequence")).withColumn(
            "word", lower("col")
        )

        tag_id = array_position(lit(self.tags), col("tag")) - 1
        vocab = self._emissions.groupBy("word").agg(
            collect_list(struct(tag_id.alias("no"), "count")).alias("seen")
        )
        vocab = vocab.select(
            "word", col("seen.no").cast("array<int>").alias("tag_nos"), "seen.count"
        )
        counts = collect_list(struct("pos", "tag_nos", "count")).alias("counts")
        emission_counts = (
            join_lookup(words, vocab, ["word"]).groupBy("row_no").agg(counts)
        )
        with_lengths = indexed.select(
            "row_no", "row", zeroifnull(array_size("_sequence")).alias("n_tokens")
        )
        joined = with_lengths.join(emission_counts, "row_no", "left")
        return joined.select(
            "row", self._decoder()("n_tokens", "counts").alias("best")
        ).select("row.*", "best.*")

    def _decoder(self) -> Callable[..., Column]:
        tag_names = pa.array(self.tags)
        log_transitions = self._log_transitions
        log_unseen = self._log_unseen

        def decode_chunk(lengths: np.ndarray, counts: pa.Array) -> pa.Array:
            offsets = np.cumulative_sum(lengths, include_initial=True)
            positions, tag_ids, tag_counts = counts.flatten().flatten()
            indices = offsets[_owners(counts)] + positions.to_numpy()
            log_emissions = np.tile(log_unseen, (offsets[-1], 1))
            log_emissions[
                indices[_owners(tag_ids)], tag_ids.flatten().to_numpy()
            ] += np.log1p(tag_counts.flatten())
            best_tag_ids, scores = viterbi(log_transitions, log_emissions, lengths)
            tags = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), tag_names.take(best_tag_ids)
            )
            return pa.StructArray.from_arrays([tags, scores], ["tags", "score"])

        @arrow_udf("tags array<string>, score double")
        def decode(n_tokens: pa.Array, counts: pa.Array) -> pa.Array:
            lengths = n_tokens.to_numpy().astype(np.int64)
            chunk_ids = (
                np.cumsum((lengths + len(tag_names)) * len(tag_names))
                // _CELLS_PER_STEP
            )
            chunk_offsets = [
                *np.flatnonzero(np.diff(chunk_ids, prepend=-1)),
                len(lengths),
            ]
            return pa.concat_arrays(
                [
                    decode_chunk(lengths[a:b], counts[a:b])
                    for a, b in pairwise(chunk_offsets)
                ]
            )

        return decode


def viterbi(
    log_transitions: np.ndarray, log_emissions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Decode concatenated sequences, returning the best tag for each token and the score of each sequence.

    ``log_transitions`` has one row per previous tag plus a final row for the start state. ``log_emissions`` has one
    row per token. Decoding is vectorized across sequences, one position at a time.
    """
    ends = np.cumsum(lengths)
    first_idx = (ends - lengths)[lengths > 0]
    last_idx = ends[lengths > 0] - 1
    is_last = np.zeros(len(log_emissions), bool)
    trellis = log_emissions.copy()
    is_last[last_idx] = True
    trellis[first_idx] += log_transitions[-1]
    steps, indices = [], first_idx
    while len(indices := indices[~is_last[indices]] + 1):
        trellis[indices] += (trellis[indices - 1, :, None] + log_transitions[:-1]).max(
            axis=1
        )
        steps.append(indices)

    tags = np.empty(len(trellis), np.int64)
    scores = np.zeros(len(lengths))
    tags[last_idx], scores[lengths > 0] = trellis[last_idx].argmax(axis=1), trellis[
        last_idx
    ].max(axis=1)
    for indices in reversed(steps):
        tags[indices - 1] = (
            trellis[indices - 1] + log_transitions[:-1, tags[indices]].T
        ).argmax(axis=1)
    return tags, scores


def _owners(lists: pa.Array) -> np.ndarray:
    """Return the parent list index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
