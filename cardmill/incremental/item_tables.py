"""Summary tables built incrementally from batches of card texts.

For every table, call ``merge`` with increasing batch numbers. Results are unaffected by duplicates, replays,
late-arriving cards or batch boundaries. To recover from an interrupted run, resubmit the unfinished batch.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cardmill.functions.money import MONEY_TYPE
from cardmill.functions.text import MISSING
from cardmill.incremental.card_log import CardLog, distinct_days
from cardmill.operators.grouping import describe_values, join_lookup, get_latest_by_key
from cardmill.operators.offers import with_amounts, with_item_no
from cardmill.operators.sequences import (
    preceding_last,
    build_ordered_groups,
    preceding_sum,
)
from cardmill.sources.schemas import CARD_KEY, CARD_KEY_SCHEMA, TIME_ORDER
from cardmill.sources.stores import DailyTable, FileLayout, KeyedTable
from cardmill.workspace import scratch_table

# Sort order of an item's price entries: stored periods, then cards, then the end sentinel.
_STORED, _CARDS, _END = range(3)


class CardSummary(ABC):
    """Base class for keyed tables derived from the deduplicated cards of all merged batches."""

    # Card log columns in addition to the card key and ``seen_at``.
    card_schema: str
    # Schema and key of the summary table, in the format ``KeyedTable`` expects.
    schema: str
    key: Sequence[str]

    def __init__(
        self, spark: SparkSession, path: str, layout: FileLayout = FileLayout()
    ) -> None:
        log_schema = f"{CARD_KEY_SCHEMA}, seen_at timestamp_ntz, {self.card_schema}"
        self.cards = CardLog(spark, f"{path}/cards", log_schema, dated_by="seen_at")
        self.table = self.open_table(spark, f"{path}/summary", layout)

    def open_table(
        self, spark: SparkSession, path: str, layout: FileLayout
    ) -> KeyedTable | DailyTable:
        """Open the table that stores the summary."""
        return KeyedTable(spark, path, self.schema, self.key, layout)

    @abstractmethod
    def prepare(self, texts: DataFrame) -> DataFrame:
        """Return the batch's cards relevant to this summary, with the card log columns and ``saved_at``."""

    @abstractmethod
    def revise(self, new_cards: DataFrame) -> DataFrame:
        """Compute replacement rows for every key affected by ``new_cards``, which are already in the log."""

    def merge(self, texts: DataFrame, batch_no: int) -> None:
        """Merge a batch of card texts into the table. Replaying an already merged batch is a no-op."""
        last_merged_batch = self.table.last_batch()
        if batch_no > last_merged_batch:
            self.cards.admit(texts, batch_no, self.prepare)
            self.table.replace(
                self.revise(self.cards.read(last_merged_batch, batch_no)), batch_no
            )

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        return self.table.read()


class CurrentListings(CardSummary):
    """The latest card for each item, with first and last seen timestamps and a card count."""

    _SHOWN = f"name string, condition string, seller_name string, price {MONEY_TYPE}, shipping_cost {MONEY_TYPE}"
    card_schema = f"item_no string, {_SHOWN}"
    schema = f"""
        item_no string, first_seen timestamp_ntz, last_seen timestamp_ntz, n_cards bigint, {_SHOWN},
        {CARD_KEY_SCHEMA}"""
    key = ("item_no",)

    def prepare(self, texts: DataFrame) -> DataFrame:
        return with_amounts(with_item_no(texts))

    def revise(self, new_cards: DataFrame) -> DataFrame:
        initial_stats = {
            "first_seen": col("seen_at"),
            "last_seen": col("seen_at"),
            "n_cards": lit(1),
        }
        combined = self.table.read(keys=new_cards).unionByName(
            new_cards.withColumns(initial_stats).drop("seen_at")
        )
        aggregates = F.min("first_seen").alias("earliest"), F.sum("n_cards").alias(
            "n_all"
        )
        merged = get_latest_by_key(
            combined, ["item_no"], ["last_seen", *CARD_KEY], *aggregates
        )
        return merged.withColumns(
            {"first_seen": col("earliest"), "n_cards": col("n_all")}
        )

    def read(self) -> DataFrame:
        return super().read().drop(*CARD_KEY)


class PriceHistory(CardSummary):
    """SCD Type 2 price history per item. A late-arriving card may split a validity period or move its start."""

    card_schema = f"item_no string, price {MONEY_TYPE}"
    schema = f"""
        item_no string, version_no bigint, price {MONEY_TYPE}, valid_from timestamp_ntz, valid_to timestamp_ntz,
        n_cards bigint"""
    key = ("item_no",)

    def prepare(self, texts: DataFrame) -> DataFrame:
        return with_amounts(with_item_no(texts)).where(col("price").isNotNull())

    def revise(self, new_cards: DataFrame) -> DataFrame:
        """Recompute each item's history from its earliest new card onward, reusing stored periods for earlier cards.

        Previously merged cards in that range are subtracted from the stored counts and replayed individually.
        """
        affected_items = scratch_table(
            new_cards.groupBy("item_no").agg(F.min("seen_at").alias("since"))
        )
        first_day = affected_items.select(F.min("since").cast("date")).first()[0]
        needs_recompute = col("seen_at") >= col("since")
        days = [day for day in self.cards.days() if first_day and day >= first_day]
        existing_cards = self.cards.read(through=self.table.last_batch(), days=days)
        replayed_cards = join_lookup(existing_cards, affected_items, ["item_no"]).where(
            needs_recompute
        )
        periods = self.table.read(keys=affected_items).withColumnRenamed(
            "valid_from", "seen_at"
        )
        stored_periods = join_lookup(periods, affected_items, ["item_no"])
        entries = [
            stored_periods.withColumns(
                {"part": lit(_STORED), "price": when(~needs_recompute, col("price"))}
            ),
            replayed_cards.withColumns({"part": lit(_STORED), "n_cards": lit(-1)}).drop(
                "price"
            ),
            replayed_cards.withColumns({"part": lit(_CARDS), "n_cards": lit(1)}),
            new_cards.withColumns({"part": lit(_CARDS), "n_cards": lit(1)}),
            affected_items.withColumn("part", lit(_END)),
        ]
        return _price_periods(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), entries)
        )


def _price_periods(entries: DataFrame) -> DataFrame:
    """Collapse each item's consecutive entries with the same ``price`` into periods, summing ``n_cards``.

    A price change or the end sentinel closes a period. Both passes depend only on preceding rows, so even an item with
    very many cards can be distributed across tasks.
    """
    order_by = ["part", *TIME_ORDER, "version_no"]
    is_price_change = col("price").isNotNull() & ~col("price").eqNullSafe(
        col("old_price")
    )
    boundaries = (
        build_ordered_groups(
            entries.select("item_no", *order_by, "price", "n_cards"),
            ["item_no"],
            order_by,
        )
        .look_back(
            old_price=preceding_last(col("price")),
            n_before=preceding_sum(col("n_cards")),
        )
        .where(is_price_change | (col("part") == _END))
        .look_back(
            opened=preceding_last(struct("seen_at", "n_before")),
            n_closed=preceding_sum(lit(1)),
        )
    )
    return boundaries.rows.where(col("n_closed") > 0).select(
        "item_no",
        col("n_closed").alias("version_no"),
        col("old_price").alias("price"),
        col("opened.seen_at").alias("valid_from"),
        col("seen_at").alias("valid_to"),
        (col("n_before") - col("opened.n_before")).alias("n_cards"),
    )


class DailySummary(CardSummary):
    """Price statistics per day and condition, partitioned by day. A batch overwrites only the affected partitions."""

    card_schema = f"condition string, price {MONEY_TYPE}, late boolean"
    schema = f"""
        day date, condition string, n_cards bigint, n_late bigint, n_priced bigint, min_price {MONEY_TYPE},
        median_price double"""

    def open_table(
        self, spark: SparkSession, path: str, layout: FileLayout
    ) -> DailyTable:
        return DailyTable(spark, path, self.schema)

    def prepare(self, texts: DataFrame) -> DataFrame:
        is_late = col("saved_at").cast("date") > col("seen_at").cast("date")
        return with_amounts(texts.withColumn("late", is_late)).fillna(
            {"condition": MISSING}
        )

    def revise(self, new_cards: DataFrame) -> DataFrame:
        cards = self.cards.read(days=distinct_days(new_cards, "seen_at"))
        cards = cards.withColumn("day", col("seen_at").cast("date"))
        return describe_values(
            cards, ["day", "condition"], "price", counts={"n_late": col("late")}
        ).select(
            "day",
            "condition",
            col("n_rows").alias("n_cards"),
            "n_late",
            col("n_values").alias("n_priced"),
            col("min").alias("min_price"),
            col("median").cast("double").alias("median_price"),
        )
