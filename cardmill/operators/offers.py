"""Base views of card texts used by most jobs: deduplicated cards and each item's current offer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from cardmill.functions.listing import ITEM_LINK_PATTERN
from cardmill.functions.money import dollar_price, shipping_charge
from cardmill.functions.times import seconds_left
from cardmill.operators.grouping import deduplicate_by_key, get_latest_by_key
from cardmill.sources.schemas import CARD_KEY, TIME_ORDER


def with_item_no(cards: DataFrame) -> DataFrame:
    """Add ``item_no``, dropping ads and placeholder cards that do not link to an item."""
    # Exploding an array of at most one match filters and projects with a single regex evaluation.
    return cards.withColumn(
        "item_no",
        explode(F.slice(regexp_extract_all("url", lit(ITEM_LINK_PATTERN), 1), 1, 1)),
    )


def deduplicate_cards(card_texts: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per card with the card key and the given columns. Duplicates are identical, so any can be kept."""
    return card_texts.select(*CARD_KEY, *columns).distinct()


def get_current_offers(card_texts: DataFrame, *columns: str) -> DataFrame:
    """Return each item's latest card: ``item_no``, ``seen_at``, the card key and the given columns."""
    return get_latest_by_key(
        with_item_no(card_texts).select("item_no", *TIME_ORDER, *columns),
        ["item_no"],
        TIME_ORDER,
    )


def with_attributes(
    cards: DataFrame, attributes: DataFrame, *columns: str
) -> DataFrame:
    """Left-join deduplicated facet columns on the card key. Cards without attributes get nulls."""
    # Force a sort-merge join: attributes grow with the cards but compress so well that Spark would broadcast millions.
    unique_attributes = deduplicate_by_key(
        attributes.select(*CARD_KEY, *columns), CARD_KEY
    ).hint("merge")
    return cards.join(unique_attributes, list(CARD_KEY), "left")


def with_amounts(cards: DataFrame) -> DataFrame:
    """Parse the display text columns present in ``cards`` into numeric values.

    ``price`` and ``shipping_cost`` are parsed as money and summed into ``total`` if both are present; ``time_left``
    is parsed into ``seconds_left``. Unparseable values become null, and their rows are kept.
    """
    parsers = {
        "price": ("price", dollar_price),
        "shipping_cost": ("shipping_cost", shipping_charge),
        "seconds_left": ("time_left", seconds_left),
    }
    amounts = {
        name: parse(col(source))
        for name, (source, parse) in parsers.items()
        if source in cards.columns
    }
    parsed = cards.withColumns(amounts)
    if {"price", "shipping_cost"} <= amounts.keys():
        return parsed.withColumn("total", col("price") + col("shipping_cost"))
    return parsed
