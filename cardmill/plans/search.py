"""Jobs that search and sort listings and validate each run's search options."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardmill.functions.listing import item_number
from cardmill.operators.facet_labels import learn_label_mapping, with_standard_labels
from cardmill.operators.grouping import deduplicate_by_key
from cardmill.operators.keywords import match_queries
from cardmill.operators.offers import deduplicate_cards, with_amounts, with_attributes
from cardmill.operators.runs import check_options
from cardmill.operators.search import (
    count_facets,
    has_keywords,
    matches_facet,
    rank_saved_searches,
    search,
    sort_key,
    top_n_by_sort_order,
)
from cardmill.operators.sequences import with_global_row_number
from cardmill.options import (
    ATTRIBUTE_FACETS,
    CONDITIONS,
    DEFAULTS,
    FACETS,
    LOWEST_TOTAL,
    PROCESSORS,
    RAM_SIZES,
    RAM_SUFFIX,
    SORT_ORDERS,
    RunOptions,
)
from cardmill.plans.inputs import read_offers
from cardmill.sources.schemas import CARD_KEY
from cardmill.sources.tables import read_table, write_table
from cardmill.workspace import get_output_dir, scratch_table


def validate_run_options(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply default options, then write valid runs to ``runs`` and invalid runs to ``quarantine``."""
    out_dir = get_output_dir(spark, out_dir, "run-options")
    checked_runs = check_options(read_table(spark, data_dir, "crawls"))
    valid_runs = write_table(checked_runs.where(col("valid")), f"{out_dir}/runs")
    invalid_runs = write_table(
        checked_runs.where(~col("valid")), f"{out_dir}/quarantine"
    )
    option_columns = [
        "lang",
        "country",
        "time_zone",
        "category",
        "ram",
        "price_order",
        "new_table",
        "sheet_name",
    ]
    return valid_runs.unionByName(invalid_runs).select(
        "crawl_id", *option_columns, "errors", "valid"
    )


def filter_keywords(
    spark: SparkSession, data_dir: str, query: str = "Laptop SSD"
) -> DataFrame:
    """Return the cards whose title contains every query term, ignoring case."""
    texts = read_table(spark, data_dir, "listing_texts")
    return deduplicate_cards(texts.where(has_keywords(col("name"), query)), "name")


def filter_facet(
    spark: SparkSession,
    data_dir: str,
    facet: str = "ram",
    values: Sequence = RAM_SIZES,
    suffix: str | None = None,
) -> DataFrame:
    """Return the cards whose ``facet`` equals one of ``values`` plus ``suffix`` (`` GB`` by default for RAM)."""
    if suffix is None:
        suffix = RAM_SUFFIX if facet == "ram" else ""
    is_match = matches_facet(col(facet), [f"{value}{suffix}" for value in values])
    return deduplicate_cards(
        read_table(spark, data_dir, "listing_attrs").where(is_match), facet
    )


def facet_search(
    spark: SparkSession,
    data_dir: str,
    query: str = "Laptop SSD",
    ram: Sequence[int] = (16, 32),
    screen_size: Sequence[str] = (),
    cpu: Sequence[str] = PROCESSORS,
    condition: Sequence[str] = CONDITIONS,
) -> DataFrame:
    """Search the current offers of all crawls by keywords and the four facets."""
    facets = RunOptions(
        ram=ram, screen_size=screen_size, cpu=cpu, condition=condition
    ).facets
    offers = read_offers(spark, data_dir, ["name", "condition"])
    return search(
        offers, read_table(spark, data_dir, "listing_attrs"), query, facets
    ).select("item_no", "name", *facets)


def facet_counts(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Count the current offers for each facet value, filtered by the selections in the other three facets."""
    return count_facets(
        read_offers(spark, data_dir, ["condition"], ["ram", "screen_size", "cpu"]),
        options.facets,
    )


def standardise_facet_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize misspelt and translated facet labels, and write the deduplicated cards with the standard labels.

    Writes the ``mapping`` and ``cards`` tables under ``out_dir`` and returns the mapping.
    """
    out_dir = get_output_dir(spark, out_dir, "facet-labels")
    texts, attributes = (
        read_table(spark, data_dir, table)
        for table in ("listing_texts", "listing_attrs")
    )
    cards = scratch_table(
        with_attributes(
            deduplicate_by_key(texts, CARD_KEY), attributes, *ATTRIBUTE_FACETS
        )
    )
    learned_mapping = learn_label_mapping(
        cards.withColumn("item_no", item_number(col("url"))), DEFAULTS.facets
    )
    mapping = write_table(learned_mapping, f"{out_dir}/mapping")
    write_table(with_standard_labels(cards, mapping, FACETS), f"{out_dir}/cards")
    return mapping


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each run's keywords, facets, page limit and sort order to the cards it scraped."""
    tables = (
        read_table(spark, data_dir, table)
        for table in ("crawls", "listing_texts", "listing_attrs")
    )
    return rank_saved_searches(*tables).select(*CARD_KEY, "rank")


def match_saved_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved keyword query against the current offers of all crawls, not only its own."""
    queries = read_table(spark, data_dir, "crawls").where(
        col("search_query").isNotNull()
    )
    return match_queries(queries, read_offers(spark, data_dir, ["name", "price"]))


def sort_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all cards by price plus shipping and write files that are globally sorted when read in filename order."""
    cards = deduplicate_cards(
        with_amounts(read_table(spark, data_dir, "listing_texts")), "total"
    )
    ranked = with_global_row_number(
        cards.withColumn("sort_key", sort_key(LOWEST_TOTAL)),
        ["sort_key", *CARD_KEY],
        "rank",
    )
    return write_table(
        ranked.drop("sort_key"), f"{get_output_dir(spark, out_dir, 'sorted')}/listings"
    )


def top_listings_by_order(
    spark: SparkSession,
    data_dir: str,
    n: int = 100,
    orders: Sequence[str] = SORT_ORDERS,
) -> DataFrame:
    """Return the top ``n`` current offers for each sort order."""
    offers = read_offers(
        spark, data_dir, ["price", "shipping_cost", "time_left"], ["listed_at"]
    )
    output_columns = ["item_no", "price", "total", "seconds_left", "listed_at"]
    top_offers = top_n_by_sort_order(
        offers.select(output_columns), orders, n, ties=["item_no"]
    )
    return top_offers.select("price_order", col("rank").cast("long"), *output_columns)
