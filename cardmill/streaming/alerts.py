"""Streaming alerts. ``alerts.changed_in(batch_no)`` returns a micro-batch's inserts, updates and withdrawals."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cardmill.functions.money import MONEY_TYPE
from cardmill.operators.grouping import join_lookup, get_latest_by_key
from cardmill.operators.offers import with_amounts, with_item_no
from cardmill.operators.runs import saved_searches
from cardmill.operators.search import has_terms
from cardmill.sources.schemas import CARD_KEY_SCHEMA, TIME_ORDER
from cardmill.sources.stores import FileLayout, KeyedTable
from cardmill.streaming.base import StreamJob, held, merge_updates


class PriceDropAlerts(StreamJob):
    """Alerts on items priced at least ``min_drop_ratio`` below their peak, and withdraws alerts when prices recover.

    The aggregation has no watermark because an item's peak price never expires. Its state is one small row per item.
    """

    inputs = {"listing_texts": (*TIME_ORDER, "url", "price")}
    aggregates = True

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        path: str,
        min_drop_ratio: float = 0.1,
        layout: FileLayout = FileLayout(),
    ) -> None:
        super().__init__(spark, input_dir, path)
        self.share_left = 1 - Fraction(str(min_drop_ratio))
        schema = f"item_no string, peak_price {MONEY_TYPE}, current_price {MONEY_TYPE}, last_seen timestamp_ntz"
        self.alerts = KeyedTable(spark, f"{path}/alerts", schema, ["item_no"], layout)

    def transform(self, texts: DataFrame) -> DataFrame:
        prices = (
            with_amounts(with_item_no(texts))
            .where(col("price") > 0)
            .select("item_no", *TIME_ORDER, "price")
        )
        latest = get_latest_by_key(
            prices, ["item_no"], TIME_ORDER, F.max("price").alias("peak_price")
        )
        return latest.withColumnsRenamed(
            {"price": "current_price", "seen_at": "last_seen"}
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        max_ratio = self.share_left
        is_price_drop = (
            col("current_price") * max_ratio.denominator
            <= col("peak_price") * max_ratio.numerator
        )
        merge_updates(
            self.alerts, batch.withColumn("withdrawn", ~is_price_drop), batch_no
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class NewItemAlerts(StreamJob):
    """Alerts each account once per item matching its keywords. An earlier card that arrives late updates the alert."""

    inputs = {"listing_texts": (*TIME_ORDER, "url", "name")}

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        path: str,
        crawls: DataFrame,
        layout: FileLayout = FileLayout(),
    ) -> None:
        super().__init__(spark, input_dir, path)
        self.searches = saved_searches(crawls).select("crawl_id", "account_id", "terms")
        schema = f"account_id bigint, item_no string, {CARD_KEY_SCHEMA}, seen_at timestamp_ntz, name string"
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", schema, ["account_id", "item_no"], layout
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        joined = join_lookup(
            with_item_no(batch).drop("url").distinct(), self.searches, ["crawl_id"]
        )
        matches = joined.where(has_terms(col("name"), col("terms")))
        card = struct(*TIME_ORDER, "name")
        key = self.alerts.key
        with held(matches.groupBy(key).agg(F.min(card).alias("card"))) as earliest:
            stored = self.alerts.read(keys=earliest).select(*key, card.alias("known"))
            upserts = earliest.join(stored, key, "left").where(
                col("known").isNull() | (col("card") < col("known"))
            )
            self.alerts.replace(upserts.select(*key, "card.*"), batch_no)

    def read(self) -> DataFrame:
        return self.alerts.read().drop("page_no", "pos")
