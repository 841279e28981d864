"""Format chosen/rejected conversation pairs for preference training using only built-in Spark functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    greatest,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cardmill.operators.grouping import join_lookup
from cardmill.operators.sequences import with_group_row_number
from cardmill.workspace import scratch_table

TURNS_PER_ROW = 4096
BYTES_PER_ROW = 2**24

_SIDES = ("chosen", "rejected")
_MESSAGE_COLUMNS = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role, ``after_role``, text, ``closing``, ``separator``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, messages: Column) -> Column:
        return array_join(transform(messages, self._message), "")

    def loss_mask(self, messages: Column) -> Column:
        """Return the rendered spans to train on: the text and ``closing`` of each message from ``trained_roles``."""

        def accumulate_spans(acc: Column, message: Column) -> Column:
            end = acc["position"] + length(self._message(message))
            start = (
                acc["position"]
                + length(message["role"])
                + len(self.opening + self.after_role)
            )
            span = struct(
                start.alias("start"), (end - len(self.separator)).alias("end")
            )
            is_trained = message["role"].isin(*self.trained_roles)
            spans = when(is_trained, array_append(acc["spans"], span)).otherwise(
                acc["spans"]
            )
            return struct(end.alias("position"), spans.alias("spans"))

        empty_spans = array().cast("array<struct<start: long, end: long>>")
        initial_state = struct(
            lit(0).cast("long").alias("position"), empty_spans.alias("spans")
        )
        return aggregate(messages, initial_state, accumulate_spans)["spans"]

    def _message(self, message: Column) -> Column:
        header = lit(self.opening), message["role"], lit(self.after_role)
        return concat(*header, message["text"], lit(self.closing + self.separator))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
    bytes_per_row: int = BYTES_PER_ROW,
) -> DataFrame:
    """Render each conversation pair's common prefix as ``prompt`` and the rest of each side as its completion.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Conversations are paired
    by id and ordered by turn, and messages are compared by role and text. Each output row has ``conv_id``, ``part``,
    ``n_prompt_turns``, ``prompt``, ``chosen``, ``rejected``, ``chosen_mask`` and ``rejected_mask`` (code point offsets
    into the completion, with exclusive ends), and a ``status``: ``ok``, ``identical``, ``no_prompt`` if the first
    messages differ, or ``no_reply`` if a completion has nothing to train on. No pairs are dropped.

    A row with one of these statuses always contains a complete pair. A task cannot hold an arbitrarily large
    conversation, so a pair with a side exceeding ``turns_per_row`` messages or ``bytes_per_row`` bytes (far beyond any
    model's context window) is split into rows with status ``fragment``. Concatenating their strings in ``part`` order
    reconstructs the prompt and completions. In every row, ``pair_status`` is the status of the complete pair.

    Duplicate rows are dropped, and distinct messages with the same turn are ordered by role and text. Null turns sort
    first, null roles become ``unknown``, null texts become empty, and rows with a null id form one conversation. A
    conversation missing from one input is treated as empty on that side. Empty inputs produce an empty result.
    """
    message_columns = (
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    messages = chosen.select("conv_id", lit("chosen").alias("side"), *message_columns)
    messages = messages.union(
        rejected.select("conv_id", lit("rejected"), *message_columns)
    )
    n_bytes = octet_length("role") + octet_length("text")
    is_long = (count("*") > turns_per_row) | (F.sum(n_bytes) > bytes_per_row)
    side_stats = messages.groupBy("conv_id", "side").agg(
        is_long.alias("is_long"), F.max(n_bytes).alias("longest")
    )
    turns_per_part = expr(
        f"least({turns_per_row:d}, greatest(1, {bytes_per_row:d} div (max(longest) + 1))) AS per_part"
    )
    pair_stats = side_stats.groupBy("conv_id").agg(
        F.max("is_long").alias("is_long"), turns_per_part
    )
    long_pairs = scratch_table(pair_stats.where("is_long").drop("is_long"))

    # Nearly all pairs fit in one row. Only oversized pairs need row numbers and a join to find their divergence point.
    short_messages, long_messages = (
        join_lookup(messages, long_pairs, ["conv_id"], how)
        for how in ("left_anti", "inner")
    )
    parts = _group_message_parts(
        short_messages.withColumn("part", lit(0).cast("long"))
    ).select("*", *_classify_pair(template))
    if not long_pairs.isEmpty():
        numbered = with_group_row_number(
            long_messages.distinct(), ["conv_id", "side"], _MESSAGE_COLUMNS, "place"
        )
        long_parts = _group_message_parts(
            numbered.withColumn("part", expr("(place - 1) div per_part"))
        )
        pair_statuses = long_parts.groupBy("conv_id").agg(
            *_classify_pair(template, F.min, F.max)
        )
        parts = parts.unionByName(join_lookup(long_parts, pair_statuses, ["conv_id"]))
    n_prompt_turns = when(col("part") > col("fork.part"), 0).otherwise(
        col("n_agreeing")
    )
    parts = parts.withColumn("n_prompt_turns", n_prompt_turns)

    completions = {
        side: F.slice(side, col("n_prompt_turns") + 1, size(side)) for side in _SIDES
    }
    return parts.select(
        "conv_id",
        "part",
        "n_prompt_turns",
        template.render(F.slice("chosen", 1, col("n_prompt_turns"))).alias("prompt"),
        *(
            template.render(messages).alias(side)
            for side, messages in completions.items()
        ),
        *(
            template.loss_mask(messages).alias(f"{side}_mask")
            for side, messages in completions.items()
        ),
        when(col("last_part") > 0, "fragment")
        .otherwise(col("pair_status"))
        .alias("status"),
        "pair_status",
    )


def _group_message_parts(messages: DataFrame) -> DataFrame:
    """Collect each side's sorted, distinct messages per pair and part, and add the length of their common prefix."""

    def messages_match(left: Column, right: Column) -> Column:
        return left["role"].eqNullSafe(right["role"]) & left["text"].eqNullSafe(
            right["text"]
        )

    messages_by_side = {
        side: collect_set(when(col("side") == side, struct(*_MESSAGE_COLUMNS)))
        for side in _SIDES
    }
    parts = messages.groupBy("conv_id", "part").agg(
        *(sort_array(messages_by_side[side]).alias(side) for side in _SIDES)
    )
    match_flags = array_append(zip_with(*_SIDES, messages_match), False)
    return parts.withColumn(
        "n_agreeing", (array_position(match_flags, False) - 1).cast("int")
    )


def _classify_pair(
    template: ChatTemplate,
    agg_min: Callable[[Column], Column] = lambda column: column,
    agg_max: Callable[[Column], Column] = lambda column: column,
) -> tuple[Column, Column, Column]:
    """Return the ``fork`` (position of the first differing message), ``pair_status`` and ``last_part`` columns.

    ``agg_min`` and ``agg_max`` aggregate positions across the parts of a multi-part pair.
    """

    def make_position(index: Column) -> Column:
        return when(index.isNotNull(), struct("part", index.alias("index")))

    def get_last_trained_position(side: str) -> Column:
        indexes = transform(
            side,
            lambda message, index: when(
                message["role"].isin(*template.trained_roles), index
            ),
        )
        return agg_max(make_position(array_max(indexes)))

    prefix_length = col("n_agreeing")
    divergence = agg_min(
        make_position(when(prefix_length < greatest(*map(size, _SIDES)), prefix_length))
    )
    status = (
        when(divergence.isNull(), "identical")
        .when(divergence == agg_min(make_position(lit(0))), "no_prompt")
        .when(
            (get_last_trained_position("chosen") >= divergence)
            & (get_last_trained_position("rejected") >= divergence),
            "ok",
        )
        .otherwise("no_reply")
    )
    return (
        divergence.alias("fork"),
        status.alias("pair_status"),
        agg_max(col("part")).alias("last_part"),
    )
