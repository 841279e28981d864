"""Marketplace search over stored data: page filters, keywords, facets and the six sort orders."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    inline,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from cardmill import options
from cardmill.functions.money import to_cents
from cardmill.functions.text import WHITE_SPACE
from cardmill.functions.times import epoch_micros
from cardmill.operators.grouping import deduplicate_by_key, join_lookup
from cardmill.operators.keywords import aggregate_query_matches, match_rollup_aggs
from cardmill.operators.markup import MARKUP, TAG_REST
from cardmill.operators.offers import with_amounts, with_attributes
from cardmill.operators.pagination import within_page_limit
from cardmill.operators.parsing import first_attribute, parse_pages
from cardmill.operators.runs import saved_searches
from cardmill.operators.sequences import top_n_per_group, with_group_row_number
from cardmill.sources.schemas import CARD_KEY
from cardmill.workspace import materialize

PAGE_LANGUAGE = {"page_language": first_attribute("html", "lang")}

_ROOT_START = r"<(?i:html)(?=[\s/>])"
_ROOT_TAG = rf"\A(?:[^<]++|(?!{_ROOT_START})(?:{MARKUP}|<))*+({_ROOT_START}{TAG_REST}>)"
_NULLS_LAST_KEY = 2**63 - 1
_SEARCHES_PER_BLOCK = 256
_FACETS_BY_CARDINALITY = ("screen_size", "condition", "ram", "cpu")


def primary_language(tag: Column) -> Column:
    """Return the lowercase primary language subtag (``en`` for ``EN-gb``), or null if it is empty."""
    return nullif(lower(substring_index(tag, "-", 1)), lit(""))


def with_page_language(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``page_language``. The root tag is extracted in the JVM, so only that tag is parsed."""
    root_tags = pages.withColumn("html", regexp_extract("html", _ROOT_TAG, 1))
    parsed = parse_pages(root_tags, PAGE_LANGUAGE)
    return parsed.withColumn("page_language", primary_language(col("page_language")))


def in_language(lang: Column | str) -> Column:
    """Check whether ``page_language`` matches the given language, ignoring the region."""
    return primary_language(col("page_language")) == primary_language(lit(lang))


def ships_to(country: Column | str) -> Column:
    """Check whether the page's shipping destination is the given country."""
    return col("ship_to") == lit(country)


def in_category(category: Column | str) -> Column:
    """Check whether the page's category path contains the given category at any level."""
    return array_contains("category_path", lit(category))


def has_terms(title: Column, terms: Column) -> Column:
    """Check whether every term is a substring of the lowercased title. An empty array matches any title, even null."""
    lowered_once = array(lower(coalesce(title, lit(""))))
    return exists(
        lowered_once, lambda lowered: forall(terms, lambda term: lowered.contains(term))
    )


def has_keywords(title: Column, query: str) -> Column:
    """Check whether the title contains every whitespace-separated query term, ignoring case."""
    lowered = lower(coalesce(title, lit("")))
    predicates = (
        lowered.contains(lower(lit(term)))
        for term in re.findall(f"[^{WHITE_SPACE}]+", query or "")
    )
    return reduce(and_, predicates, lit(True))


def matches_facet(value: Column, labels: Sequence[str] | Column) -> Column:
    """Check whether the value equals a selected label. An empty selection matches anything; otherwise null fails."""
    if isinstance(labels, Column):
        return (size(labels) == 0) | coalesce(array_contains(labels, value), lit(False))
    return value.isNotNull() & value.isin(*labels) if labels else lit(True)


def matches_facets(facets: Mapping[str, Sequence[str] | Column]) -> Column:
    """Check whether a row matches every facet, given the selected labels by column name."""
    return reduce(
        and_,
        (matches_facet(col(facet), labels) for facet, labels in facets.items()),
        lit(True),
    )


def filter_facets(df: DataFrame, facets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Filter rows by the given facets, ignoring facets with no corresponding column."""
    return df.where(
        matches_facets(
            {facet: labels for facet, labels in facets.items() if facet in df.columns}
        )
    )


def search(
    cards: DataFrame,
    attributes: DataFrame,
    query: str,
    facets: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the cards that match the facets and whose ``name`` contains the keywords, joined to their attributes.

    Both sides are filtered before the join. The final filter drops cards that lack the required attributes.
    """
    candidates = filter_facets(cards, facets).where(has_keywords(col("name"), query))
    enriched = with_attributes(
        candidates,
        filter_facets(attributes, facets),
        "ram",
        "screen_size",
        "cpu",
        "listed_at",
    )
    return filter_facets(enriched, facets)


def sort_key(order: str) -> Column:
    """Return an ascending integer sort key for the given sort order, with nulls last.

    Reads ``total``, ``price``, ``seconds_left`` or ``listed_at``, depending on the order.
    """
    keys = {
        options.LOWEST_TOTAL: lambda: to_cents(col("total")),
        options.HIGHEST_TOTAL: lambda: -to_cents(col("total")),
        options.LOWEST_PRICE: lambda: to_cents(col("price")),
        options.HIGHEST_PRICE: lambda: -to_cents(col("price")),
        options.ENDING_SOONEST: lambda: col("seconds_left"),
        options.NEWLY_LISTED: lambda: -epoch_micros(col("listed_at")),
    }
    if order not in keys:
        raise ValueError(f"unknown sort order {order!r}; choose from {list(keys)}")
    return coalesce(keys[order](), lit(_NULLS_LAST_KEY))


def top_n_by_sort_order(
    listings: DataFrame, orders: Sequence[str], n: int, ties: Sequence[str]
) -> DataFrame:
    """Return the top ``n`` listings for each sort order in one pass, adding ``price_order`` and ``rank``."""
    keys = (
        struct(lit(order).alias("price_order"), sort_key(order).alias("sort_key"))
        for order in orders
    )
    keyed = listings.select(inline(array(*keys)), "*")
    return top_n_per_group(keyed, ["price_order"], ["sort_key", *ties], n).drop(
        "sort_key"
    )


def matches_saved_search() -> Column:
    """Check whether a card's ``name`` and ``condition`` match the ``saved_searches`` row it is joined to."""
    return matches_facet(col("condition"), col("wanted_condition")) & has_terms(
        col("name"), col("terms")
    )


def with_run_sort_key(
    cards: DataFrame, attributes: DataFrame, searches: DataFrame
) -> DataFrame:
    """Join cards to their run's search, filter by its attribute facets and add the ``sort_key`` for its sort order."""
    hardware_facets = {
        facet: col(f"wanted_{facet}") for facet in ("ram", "screen_size", "cpu")
    }
    enriched = with_attributes(cards, attributes, *hardware_facets, "listed_at")
    key = coalesce(
        *(
            when(col("price_order") == order, sort_key(order))
            for order in options.SORT_ORDERS
        )
    )
    return (
        join_lookup(enriched, searches, ["crawl_id"])
        .where(matches_facets(hardware_facets))
        .withColumn("sort_key", key)
    )


def rank_saved_searches(
    crawls: DataFrame, texts: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Filter each run's cards by its keywords, page limit and facets, then ``rank`` them by its sort order."""
    searches = saved_searches(crawls).where(
        col("price_order").isin(*options.SORT_ORDERS)
    )
    # Filter on card fields first, so only the keys and amounts of matching cards reach the attributes join.
    texts = texts.select(
        *CARD_KEY, "name", "condition", "price", "shipping_cost", "time_left"
    )
    candidates = join_lookup(
        deduplicate_by_key(texts, CARD_KEY), searches, ["crawl_id"]
    )
    candidates = candidates.where(
        within_page_limit(col("page_limit")) & matches_saved_search()
    )
    cards = with_amounts(candidates).select(*CARD_KEY, "price", "total", "seconds_left")
    keyed = with_run_sort_key(cards, attributes, searches).select(*CARD_KEY, "sort_key")
    return with_group_row_number(
        keyed, ["crawl_id"], ["sort_key", "page_no", "pos"], "rank"
    )


def count_matches(searches: DataFrame, offers: DataFrame) -> DataFrame:
    """Add the number of matching offers (``n_items``) and the cheapest match to each ``saved_searches`` row.

    Offers must have the facet columns, ``item_no``, ``total`` and ``held`` (the search terms found in the title).
    ``cheapest_item`` is the lowest item number among matches at ``min_total``; both are null if no match has a total.

    Searches are deduplicated, and offers are pre-aggregated by term set and combination of facet labels. Searches and
    combinations both grow with the data, so they are never joined directly. Instead, the aggregates are rolled up one
    facet at a time, once for all searches with the same selections so far. The join for the last facet is salted by
    block to reduce skew from the most popular keys.
    """
    criteria = {"wanted": "terms"} | {
        f"wanted_{facet}": f"wanted_{facet}" for facet in _FACETS_BY_CARDINALITY
    }
    normalized = (
        sort_array(array_distinct(source)).alias(name)
        for name, source in criteria.items()
    )
    keyed = searches.withColumn("search", struct(*normalized))
    distinct = materialize(keyed.select("search.*").distinct())
    key, (facet, *remaining_facets) = ["wanted"], _FACETS_BY_CARDINALITY
    rollup = aggregate_query_matches(
        distinct.select(key).distinct(), offers, "total", options.FACETS
    )
    rollup = rollup.groupBy(*key, *options.FACETS).agg(*match_rollup_aggs())
    while remaining_facets:
        labels_col = f"wanted_{facet}"
        groups = distinct.groupBy(*key, labels_col).agg(
            ceil(count("*") / _SEARCHES_PER_BLOCK).alias("n_blocks")
        )
        matched = join_lookup(rollup.drop("n_blocks"), groups, key).where(
            matches_facet(col(facet), col(labels_col))
        )
        rollup = matched.groupBy(*groups.columns, *remaining_facets).agg(
            *match_rollup_aggs()
        )
        key, (facet, *remaining_facets) = [*key, labels_col], remaining_facets

    rollup = rollup.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    ).drop("n_blocks")
    salted = join_lookup(distinct, groups, key).withColumn(
        "block", pmod(xxhash64(*criteria), "n_blocks")
    )
    matched = salted.join(rollup, [*key, "block"]).where(
        matches_facet(col(facet), col(f"wanted_{facet}"))
    )
    results = matched.groupBy(struct(*criteria).alias("search")).agg(
        *match_rollup_aggs()
    )
    return join_lookup(keyed, results, ["search"], "left").select(
        *searches.columns,
        zeroifnull("n_items").alias("n_items"),
        col("cheapest.total").alias("min_total"),
        col("cheapest.item_no").alias("cheapest_item"),
    )


def count_facets(listings: DataFrame, facets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count the listings per facet and value, and how many of them match all the other facets."""
    flagged = listings.withColumns(
        {
            f"passes_{facet}": matches_facet(col(facet), facets[facet])
            for facet in facets
        }
    )
    facet_structs = (
        struct(
            lit(facet).alias("facet"),
            col(facet).alias("value"),
            col(facet).isin(*facets[facet]).alias("selected"),
            reduce(
                and_,
                (col(f"passes_{other}") for other in facets if other != facet),
                lit(True),
            ).alias("available"),
        )
        for facet in facets
    )
    return (
        flagged.select(inline(array(*facet_structs)))
        .where(col("value").isNotNull())
        .groupBy("facet", "value", "selected")
        .agg(count("*").alias("n_items"), count_if("available").alias("n_available"))
        .select("facet", "value", "n_items", "n_available", "selected")
    )
