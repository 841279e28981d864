"""Jobs that build a search index or archive under ``out_dir`` and then query only the stored data.

To query an existing index or archive, use ``OfferIndex`` or ``PageArchive``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardmill.incremental.offer_index import OfferIndex
from cardmill.operators.runs import saved_searches, with_defaults
from cardmill.options import CONDITIONS, FACETS, PROCESSORS, RunOptions
from cardmill.plans.replays import replay
from cardmill.sources.arrivals import DEFAULT_BATCHES, split_arrival_batches
from cardmill.sources.page_archive import PageArchive
from cardmill.sources.schemas import PAGE_KEY
from cardmill.sources.tables import read_table
from cardmill.streaming.indexes import ArchivedPages, IndexedOffers
from cardmill.workspace import get_empty_output_dir


def _build_index(
    spark: SparkSession, data_dir: str, out_dir: str | None, n_batches: int
) -> OfferIndex:
    """Load all cards into a new index in arrival order, replay the last batch, and reopen the index."""
    index_dir = get_empty_output_dir(spark, out_dir, "offer-index")
    attributes = read_table(spark, data_dir, "listing_attrs")
    batches = list(
        enumerate(
            split_arrival_batches(
                read_table(spark, data_dir, "listing_texts"), n_batches
            )
        )
    )
    index = OfferIndex(spark, index_dir)
    for batch_no, batch in [*batches, batches[-1]]:
        index.update(batch, attributes, batch_no)
    return OfferIndex(spark, index_dir)


def search_offer_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Index the current offers incrementally, then query the index with each run's keywords and facets."""
    searches = saved_searches(read_table(spark, data_dir, "crawls"))
    results = _build_index(spark, data_dir, out_dir, n_batches).answer(searches)
    return results.select("crawl_id", "n_items", "min_total", "cheapest_item")


def indexed_facet_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    query: str = "Laptop SSD",
    ram: Sequence[int] = (16, 32),
    screen_size: Sequence[str] = (),
    cpu: Sequence[str] = PROCESSORS,
    condition: Sequence[str] = CONDITIONS,
) -> DataFrame:
    """Index the current offers, search by n-gram postings and facet bitmaps, and return matches with total cost."""
    facets = RunOptions(
        ram=ram, screen_size=screen_size, cpu=cpu, condition=condition
    ).facets
    matches = _build_index(spark, data_dir, out_dir, n_batches=1).search(query, facets)
    return matches.select("item_no", "name", *FACETS, "total")


def stream_offers_to_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    query: str = "",
    ram: Sequence[int] = (16, 32),
    screen_size: Sequence[str] = (),
    cpu: Sequence[str] = (),
    condition: Sequence[str] = (),
) -> DataFrame:
    """Update the index as cards and attributes arrive separately, then return the offers matching a search."""
    facets = RunOptions(
        ram=ram, screen_size=screen_size, cpu=cpu, condition=condition
    ).facets
    matches = replay(
        IndexedOffers, spark, data_dir, out_dir, query=query, facets=facets
    )
    return matches.select("item_no", "name", *FACETS, "total")


def _build_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> PageArchive:
    archive = PageArchive(spark, get_empty_output_dir(spark, out_dir, "page-archive"))
    archive.write(read_table(spark, data_dir, "listing_pages"))
    return archive


def archived_run_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the fetches, then read those matching their run's country, scanning only the runs' destinations."""
    runs = with_defaults(
        read_table(spark, data_dir, "crawls").select("crawl_id", "country")
    )
    return (
        _build_archive(spark, data_dir, out_dir)
        .shown_to(runs)
        .select("page_id", *PAGE_KEY, "ship_to")
    )


def archived_category_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    category: str = RunOptions.category,
) -> DataFrame:
    """Archive the fetches, then read those in a category's subtree using range filters on ``category_no``."""
    fetches = _build_archive(spark, data_dir, out_dir).read(category=category)
    return fetches.select("page_id", *PAGE_KEY, "category_path", "category_no")


def stream_pages_to_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    country: str = RunOptions.country,
    category: str = RunOptions.category,
) -> DataFrame:
    """Stream fetches into the archive, including new categories, then read those for a country and category."""
    fetches = replay(
        ArchivedPages, spark, data_dir, out_dir, country=country, category=category
    )
    return fetches.select("page_id", *PAGE_KEY, "ship_to", "category_path")
