"""Streaming jobs over card texts that count each card exactly once.

Duplicate and late cards can arrive at any time. A watermark would drop rows, and without one the state would grow
unbounded. These jobs instead deduplicate against a ``CardLog``, reading only the days that a batch touches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, try_divide

from cardmill.functions.money import MONEY_TYPE
from cardmill.functions.text import MISSING
from cardmill.functions.times import floor_time
from cardmill.incremental.card_log import CardLog, distinct_days
from cardmill.incremental.item_tables import CardSummary
from cardmill.operators.offers import with_amounts, with_item_no
from cardmill.operators.search import filter_facets
from cardmill.options import DEFAULTS, RunOptions
from cardmill.sources.schemas import (
    CARD_KEY,
    CARD_KEY_SCHEMA,
    RECORD_FIELDS,
    SCHEMAS,
    TIME_ORDER,
)
from cardmill.sources.stores import BATCH, BatchLog, FileLayout
from cardmill.streaming.base import StreamJob


class DistinctCards(StreamJob):
    """Deduplicates incoming cards and stores each one with all its columns."""

    inputs = {"listing_texts": (*TIME_ORDER, "saved_at", *RECORD_FIELDS)}

    def __init__(self, spark: SparkSession, inbox: str, path: str) -> None:
        super().__init__(spark, inbox, path)
        self.cards = CardLog(
            spark, f"{path}/cards", SCHEMAS["listing_texts"], dated_by="saved_at"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.cards.admit(batch, batch_id)

    def read(self) -> DataFrame:
        return self.cards.read()


class _WindowAggregates(CardSummary):
    """Counts, sums and minimums per sliding window and condition, updated incrementally from new cards."""

    card_schema = f"condition string, price {MONEY_TYPE}"
    schema = f"""
        window_start timestamp_ntz, condition string, n_cards bigint, n_priced bigint, min_price {MONEY_TYPE},
        total decimal(38,2)"""
    key = ("window_start", "condition")
    _MERGES = {"n_cards": F.sum, "n_priced": F.sum, "min_price": F.min, "total": F.sum}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: timedelta,
        slide: timedelta,
        layout: FileLayout,
    ) -> None:
        if length % slide:
            raise ValueError("the window length must be a multiple of the slide")
        super().__init__(spark, path, layout)
        self.length, self.slide = length, slide

    def prepare(self, texts_df: DataFrame) -> DataFrame:
        return with_amounts(texts_df).fillna({"condition": MISSING})

    def revise(self, new_cards_df: DataFrame) -> DataFrame:
        panes_df = new_cards_df.groupBy(
            floor_time(col("seen_at"), self.slide).alias("pane"), "condition"
        ).agg(
            count("*").alias("n_cards"),
            count("price").alias("n_priced"),
            F.min("price").alias("min_price"),
            F.sum("price").alias("total"),
        )
        window_starts = array(
            *(
                col("pane") - lit(self.slide * i)
                for i in range(self.length // self.slide)
            )
        )
        updates_df = panes_df.withColumn("window_start", explode(window_starts)).drop(
            "pane"
        )
        grouped = (
            self.table.read(keys=updates_df)
            .unionByName(updates_df)
            .groupBy(self.table.key)
        )
        return grouped.agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self._MERGES.items())
        )


class PriceWindows(StreamJob):
    """Maintains sliding-window price statistics per condition.

    Cards saved more than ``max_delay`` after they were seen are routed to ``too_late``.
    """

    inputs = {"listing_texts": (*TIME_ORDER, "saved_at", *RECORD_FIELDS)}

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        path: str,
        length: timedelta = timedelta(hours=24),
        slide: timedelta = timedelta(hours=6),
        max_delay: timedelta = timedelta(hours=24),
        layout: FileLayout = FileLayout(),
    ) -> None:
        super().__init__(spark, inbox, path)
        self.max_delay = max_delay
        self.figures = _WindowAggregates(spark, path, length, slide, layout)
        self.too_late = BatchLog(spark, f"{path}/too_late", SCHEMAS["listing_texts"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_late = col("saved_at") > col("seen_at") + lit(self.max_delay)
        self.too_late.append(batch.where(is_late), batch_id)
        self.figures.merge(batch.where(~is_late), batch_id)

    def read(self) -> DataFrame:
        mean_price = try_divide(col("total").cast("double"), "n_priced")
        return self.figures.read().withColumn("mean_price", mean_price).drop("total")


class _PresenceIntervals(CardSummary):
    """Presence intervals per item. New cards are merged into the stored intervals without rereading old cards."""

    card_schema = f"item_no string, price {MONEY_TYPE}"
    schema = f"item_no string, first_seen timestamp_ntz, last_seen timestamp_ntz, n_cards bigint, min_price {MONEY_TYPE}"
    key = ("item_no",)
    _MERGES = {
        "first_seen": F.min,
        "last_seen": F.max,
        "n_cards": F.sum,
        "min_price": F.min,
    }

    def __init__(
        self, spark: SparkSession, path: str, max_gap: timedelta, layout: FileLayout
    ) -> None:
        super().__init__(spark, path, layout)
        self.max_gap = max_gap

    def prepare(self, texts_df: DataFrame) -> DataFrame:
        return with_amounts(with_item_no(texts_df))

    def revise(self, new_cards_df: DataFrame) -> DataFrame:
        # Cards in the same ``max_gap`` time bucket always share an interval. Pre-aggregating them bounds the size of
        # each item's window partition by its time range rather than its card count.
        buckets_df = new_cards_df.groupBy(
            "item_no", floor_time(col("seen_at"), self.max_gap)
        ).agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            count("*").alias("n_cards"),
            F.min("price").alias("min_price"),
        )
        item_window = Window.partitionBy("item_no").orderBy("first_seen")
        max_prior_end = F.max("last_seen").over(
            item_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self.table.read(keys=new_cards_df)
            .unionByName(buckets_df.select(self.table.columns))
            .withColumn(
                "after_gap", col("first_seen") > max_prior_end + lit(self.max_gap)
            )
            .withColumn("spell_no", count_if("after_gap").over(item_window))
            .groupBy("item_no", "spell_no")
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in self._MERGES.items()))
        )


class ItemPresence(StreamJob):
    """Sessionizes each item's observations into presence intervals. A late card can merge two intervals."""

    inputs = {"listing_texts": (*TIME_ORDER, "url", "price")}

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        path: str,
        max_gap: timedelta = timedelta(hours=72),
        layout: FileLayout = FileLayout(),
    ) -> None:
        super().__init__(spark, inbox, path)
        self.spells = _PresenceIntervals(spark, path, max_gap, layout)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.spells.merge(batch, batch_id)

    def read(self) -> DataFrame:
        return self.spells.read()


class FacetMatches(StreamJob):
    """Joins the card and attribute streams and appends the rows that match the facet filters.

    Each side is filtered by its own facets and logged before the join. A match is emitted in the batch in which
    its second side arrives.
    """

    inputs = {
        "listing_texts": (*CARD_KEY, "saved_at", "condition", "price"),
        "listing_attrs": (*CARD_KEY, "saved_at", "ram", "screen_size", "cpu"),
    }

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        path: str,
        options: RunOptions = DEFAULTS,
        max_apart: timedelta = timedelta(hours=1),
    ) -> None:
        super().__init__(spark, inbox, path)
        self.facets = options.facets
        self.max_apart = max_apart
        base_ddl = f"{CARD_KEY_SCHEMA}, saved_at timestamp_ntz"
        attr_ddl = "ram string, screen_size string, cpu string"
        self.cards = CardLog(
            spark,
            f"{path}/cards",
            f"{base_ddl}, condition string, price {MONEY_TYPE}",
            "saved_at",
        )
        self.attributes = CardLog(
            spark, f"{path}/attributes", f"{base_ddl}, {attr_ddl}", "saved_at"
        )
        self.matches = BatchLog(
            spark,
            f"{path}/matches",
            f"{CARD_KEY_SCHEMA}, condition string, {attr_ddl}, price {MONEY_TYPE}",
        )

    def transform(self, texts_df: DataFrame, attrs_df: DataFrame) -> DataFrame:
        filtered_cards_df = with_amounts(
            filter_facets(texts_df, self.facets)
        ).withColumn("is_card", lit(True))
        filtered_attrs_df = filter_facets(attrs_df, self.facets).withColumn(
            "is_card", lit(False)
        )
        return filtered_cards_df.unionByName(
            filtered_attrs_df, allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.cards.admit(batch.where(col("is_card")), batch_id)
        self.attributes.admit(batch.where(~col("is_card")), batch_id)
        days = distinct_days(batch, "saved_at", margin=self.max_apart.days + 1)
        prev_id = batch_id - 1
        new_card_pairs_df = self._pair(
            self.cards.read(after=prev_id), self.attributes.read(days=days)
        )
        old_card_pairs_df = self._pair(
            self.cards.read(through=prev_id, days=days),
            self.attributes.read(after=prev_id),
        )
        self.matches.append(new_card_pairs_df.unionByName(old_card_pairs_df), batch_id)

    def read(self) -> DataFrame:
        return self.matches.read().drop(BATCH)

    def _pair(self, cards_df: DataFrame, attrs_df: DataFrame) -> DataFrame:
        joined_df = cards_df.join(
            attrs_df.withColumnRenamed("saved_at", "described_at"), list(CARD_KEY)
        )
        return joined_df.where(
            F.abs(col("saved_at") - col("described_at")) <= lit(self.max_apart)
        )
