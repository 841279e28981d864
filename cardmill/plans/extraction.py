"""Jobs that extract fields, text and markup from pages. None of them needs a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from cardmill.functions.entities import earliest_match
from cardmill.functions.money import loose_shipping_amounts
from cardmill.functions.text import MISSING, decimal_numbers, strip
from cardmill.operators import parsing
from cardmill.operators.markup import parse_selector
from cardmill.operators.parsing import explode_cards, parse_pages
from cardmill.operators.records import (
    FALLBACK_PATTERNS,
    FIELDS,
    SELECTORS,
    Field,
    extract_page_fields,
    build_record_extractors,
    extract_card_records,
)
from cardmill.sources.schemas import PAGE_KEY
from cardmill.sources.tables import read_table

ARTICLE_FIELDS = {
    "heading": "article h1",
    "menu": "nav li a",
    "advert": "div.ad",
    "price": SELECTORS["price"],
}


def _read_html(
    spark: SparkSession, data_dir: str, table: str = "listing_pages"
) -> DataFrame:
    return read_table(spark, data_dir, table).select("page_id", "html")


def _read_cards(
    spark: SparkSession, data_dir: str, **readings: parsing.Extractor
) -> DataFrame:
    return explode_cards(
        parse_pages(_read_html(spark, data_dir), per_card=readings), "page_id"
    )


def explode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each fetch into one row per card, including hidden cards, with the card's plain text."""
    fetches = read_table(spark, data_dir, "listing_pages").select(
        "page_id", *PAGE_KEY, "html"
    )
    return explode_cards(
        parse_pages(fetches, per_card={"text": parsing.plain_text()}),
        "page_id",
        *PAGE_KEY,
    )


def listing_records(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """Build the seven-field record for each card, distinguishing missing, hidden and unrecognised values."""
    parsed = parse_pages(
        _read_html(spark, data_dir), per_card=build_record_extractors(fields)
    )
    return extract_card_records(parsed, "page_id", fields=fields)


def select_text(
    spark: SparkSession, data_dir: str, selector: str = SELECTORS["name"]
) -> DataFrame:
    """Return each card's stripped visible texts for a selector (the title by default), or null if nothing matches."""
    cards = _read_cards(spark, data_dir, texts=parsing.visible_texts(selector))
    return cards.withColumn("texts", transform("texts", strip))


def visible_texts(
    spark: SparkSession, data_dir: str, selector: str = SELECTORS["price"]
) -> DataFrame:
    """Return the raw texts of a selector's visible matches in each card, and the number of hidden matches."""
    cards = _read_cards(
        spark,
        data_dir,
        texts=parsing.visible_texts(selector),
        n_matches=parsing.match_count(selector),
    )
    n_hidden = col("n_matches") - zeroifnull(array_size("texts"))
    return cards.select("page_id", "pos", "texts", n_hidden.alias("n_hidden"))


def select_href(
    spark: SparkSession, data_dir: str, selector: str = SELECTORS["url"]
) -> DataFrame:
    """Return the URL of each card's first link, even if hidden: ``N/A`` if there is no link, null if it has no href."""
    return _read_cards(
        spark, data_dir, url=parsing.first_attribute(selector, "href", missing=MISSING)
    )


def fallback_extract(
    spark: SparkSession, data_dir: str, field: str = "price"
) -> DataFrame:
    """List cards where a field's selector has no match, with the fallback value from their text, for review."""
    cards = _read_cards(
        spark,
        data_dir,
        n_matches=parsing.match_count(SELECTORS[field]),
        text=parsing.plain_text(),
    )
    value = coalesce(
        earliest_match(col("text"), FALLBACK_PATTERNS[field]), lit(MISSING)
    )
    return cards.where(col("n_matches") == 0).select(
        "page_id", "pos", value.alias("value"), "text"
    )


def shipping_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's shipping texts leniently: zero if any says free, otherwise the first number in each text."""
    cards = _read_cards(
        spark, data_dir, texts=parsing.visible_texts(SELECTORS["shipping_cost"])
    )
    return cards.select(
        "page_id", "pos", loose_shipping_amounts(col("texts")).alias("amounts")
    )


def select_custom_fields(
    spark: SparkSession, data_dir: str, selectors: Mapping[str, str] = ARTICLE_FIELDS
) -> DataFrame:
    """Extract the caller's own fields from any web pages. Unsupported selectors are rejected before reading."""
    for selector in selectors.values():
        parse_selector(selector)
    return extract_page_fields(_read_html(spark, data_dir, "pages"), selectors)


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert listing pages and other web pages to plain text, dropping scripts, styles and comments."""
    listing_pages, other_pages = (
        _read_html(spark, data_dir, table).select(lit(table).alias("source"), "*")
        for table in ("listing_pages", "pages")
    )
    pages = listing_pages.unionByName(other_pages).withColumn(
        "has_html", col("html").isNotNull()
    )
    parsed = parse_pages(pages, {"text": parsing.plain_text()})
    return parsed.select(
        "source", "page_id", when(col("has_html"), col("text")).alias("text")
    )


def element_source(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = ("h1", "article", "table")
) -> DataFrame:
    """Return the raw outer HTML of the first element with each tag on every web page, or null if there is none."""
    extractors = {
        f"markup_{i}": parsing.first_outer_html(tag) for i, tag in enumerate(tags)
    }
    tag_structs = (
        struct(lit(tag).alias("tag"), col(col_name).alias("markup"))
        for tag, col_name in zip(tags, extractors, strict=True)
    )
    return parse_pages(_read_html(spark, data_dir, "pages"), extractors).select(
        "page_id", inline(array(*tag_structs))
    )


def element_numbers(spark: SparkSession, data_dir: str, tag: str = "li") -> DataFrame:
    """Extract decimal numbers from the markup of each fetch's first ``tag`` element, including its attributes."""
    parsed = parse_pages(
        _read_html(spark, data_dir), {"markup": parsing.first_outer_html(tag)}
    )
    return parsed.select(
        "page_id", decimal_numbers(coalesce("markup", lit(""))).alias("numbers")
    )
