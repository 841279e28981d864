"""Jobs that parse raw listing text into numbers, timestamps and normalized values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    convert_timezone,
    inline,
    lit,
    struct,
    when,
)

from cardmill.functions import money
from cardmill.functions.entities import ENTITY_PATTERNS, earliest_match, annotated_text
from cardmill.functions.text import decimal_numbers, squeeze
from cardmill.functions.times import UNIT_SECONDS, known_zone, add_seconds, seconds_left
from cardmill.operators.cleaning import MONEY_CLEANERS, clean_listings
from cardmill.operators.currencies import with_usd_amount
from cardmill.operators.grouping import join_lookup
from cardmill.operators.offers import deduplicate_cards
from cardmill.options import DEFAULTS
from cardmill.sources.schemas import CARD_KEY, RECORD_FIELDS
from cardmill.sources.tables import read_table, write_table
from cardmill.workspace import get_output_dir, repartition_small_input


def clean_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaners: Mapping[str, Callable[[Column], Column]] = MONEY_CLEANERS,
) -> DataFrame:
    """Write one typed ``listings`` row per raw card, with numeric amounts and cleaned titles."""
    raw_df = repartition_small_input(
        read_table(spark, data_dir, "listing_texts").select(*CARD_KEY, *RECORD_FIELDS)
    )
    listings = clean_listings(raw_df, read_table(spark, data_dir, "lexicon"), cleaners)
    return write_table(
        listings, f"{get_output_dir(spark, out_dir, 'clean-records')}/listings"
    )


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw prices as dollar amounts. Ranges, other currencies and malformed values become null."""
    raw_df = read_table(spark, data_dir, "listing_texts")
    return raw_df.select(*CARD_KEY, money.dollar_price(col("price")).alias("price"))


def price_tokens(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = money.PRICE_PATTERNS
) -> DataFrame:
    """Extract dollar prices, ranges and tenge prices from raw price text, using the first matching pattern."""
    raw_df = read_table(spark, data_dir, "listing_texts")
    return raw_df.select(
        *CARD_KEY, money.price_tokens(col("price"), patterns).alias("tokens")
    )


def shipping_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every stored shipping text as ``Free``, ``Local``, an amount or ``No shipping info``."""
    raw_df = read_table(spark, data_dir, "listing_texts")
    return raw_df.select(
        *CARD_KEY, money.shipping_class(col("shipping_cost")).alias("shipping_class")
    )


def clean_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify shipping text and parse a numeric cost from both the raw text and the class."""
    text = col("shipping_cost")
    classified = read_table(spark, data_dir, "listing_texts").withColumn(
        "shipping_class", money.shipping_class(text)
    )
    return classified.select(
        *CARD_KEY,
        "shipping_class",
        money.shipping_number(text).alias("from_text"),
        money.shipping_number(col("shipping_class")).alias("from_class"),
    )


def clean_time_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse auction countdowns into hours remaining and an end time, in both UTC and the run's time zone."""
    auctions = read_table(spark, data_dir, "listing_texts").where(
        col("time_left").isNotNull()
    )
    countdowns = deduplicate_cards(
        auctions, "seen_at", seconds_left(col("time_left")).alias("seconds")
    )
    time_zones = read_table(spark, data_dir, "crawls").select(
        "crawl_id", "time_zone", known_zone(col("time_zone")).alias("zone")
    )
    time_zone = when(col("time_zone").isNull(), DEFAULTS.time_zone).otherwise(
        col("zone")
    )
    ends_at = add_seconds(col("seen_at"), col("seconds"))
    return join_lookup(countdowns, time_zones, ["crawl_id"], "left").select(
        *CARD_KEY,
        (col("seconds") / UNIT_SECONDS["h"]).alias("hours_left"),
        ends_at.alias("ends_at"),
        convert_timezone(lit("UTC"), time_zone, ends_at).alias("ends_local"),
    )


def prices_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize dollar, tenge and euro prices to USD, using the exchange rate as of each card's ``seen_at``."""
    raw_df = read_table(spark, data_dir, "listing_texts")
    cards = deduplicate_cards(raw_df, "seen_at", squeeze(col("price")).alias("price"))
    amounts = cards.withColumn("price", money.currency_amount(col("price"))).select(
        *CARD_KEY, "seen_at", "price.*"
    )
    return with_usd_amount(amounts, read_table(spark, data_dir, "exchange_rates")).drop(
        "seen_at"
    )


def decimal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all decimal numbers from card text and other documents as price candidates."""
    cards, documents = (
        read_table(spark, data_dir, table).select(
            lit(table).alias("source"),
            col(key).alias("id"),
            decimal_numbers(col("text")).alias("candidates"),
        )
        for table, key in (("tagged_cards", "card_id"), ("documents", "doc_id"))
    )
    return cards.unionByName(documents)


def first_entity(
    spark: SparkSession,
    data_dir: str,
    patterns: Mapping[str, Sequence[str]] = ENTITY_PATTERNS,
) -> DataFrame:
    """Extract each label's first pattern match from manually annotated cards and check it against the annotations."""
    text = col("text")
    matches = (
        struct(
            lit(label).alias("label"),
            earliest_match(text, patterns[label]).alias("entity"),
        )
        for label in patterns
    )
    extracted = repartition_small_input(
        read_table(spark, data_dir, "tagged_cards")
    ).select("*", inline(array(*matches)))
    is_correct = col("entity").eqNullSafe(
        annotated_text(text, col("entities"), col("label"))
    )
    return extracted.select(
        "card_id",
        "label",
        "entity",
        when(col("entities").isNotNull(), is_correct).alias("correct"),
    )
