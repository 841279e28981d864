"""Jobs that build an incrementally maintained table from historical data, in arrival order.

Each job also simulates the failure its table must tolerate, a replayed batch or an interrupted load, so a rebuild
also tests recovery. For daily incremental updates, use ``cardmill.incremental``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cardmill.incremental.item_tables import (
    CardSummary,
    CurrentListings,
    DailySummary,
    PriceHistory,
)
from cardmill.incremental.page_tables import LatestCards, PageLoader, RepairableListings
from cardmill.sources.arrivals import DEFAULT_BATCHES, split_arrival_batches
from cardmill.sources.schemas import CARD_KEY
from cardmill.sources.tables import read_table
from cardmill.workspace import get_empty_output_dir

# CSS selectors for three of the fields in the marketplace's newer layout.
NEW_SELECTORS = {
    "price": ".s-item__amount",
    "shipping_cost": ".s-item__delivery",
    "condition": ".s-item__grade .SECONDARY_INFO",
}


def _merge_history(
    table: CardSummary | LatestCards, history: DataFrame, n_batches: int
) -> DataFrame:
    """Merge all batches, then replay the last one to simulate a scheduler retrying a batch that already succeeded."""
    batches = list(enumerate(split_arrival_batches(history, n_batches)))
    for batch_no, batch in [*batches, batches[-1]]:
        table.merge(batch, batch_no)
    return table.read()


def upsert_current_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Build the table of each item's current state by upserting batches of newly saved cards."""
    table = CurrentListings(
        spark, get_empty_output_dir(spark, out_dir, "current-listings")
    )
    return _merge_history(
        table, read_table(spark, data_dir, "listing_texts"), n_batches
    )


def merge_price_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Build each item's price history as validity intervals, which late-arriving cards split or extend."""
    table = PriceHistory(spark, get_empty_output_dir(spark, out_dir, "price-history"))
    return _merge_history(
        table, read_table(spark, data_dir, "listing_texts"), n_batches
    )


def refresh_daily_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Build the daily price summary, rewriting only the days affected by each batch's new or late-arriving cards."""
    table = DailySummary(spark, get_empty_output_dir(spark, out_dir, "daily-summary"))
    return _merge_history(
        table, read_table(spark, data_dir, "listing_texts"), n_batches
    )


def replace_refetched_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Build a card table in which a newer fetch of a page replaces all of the page's cards."""
    table = LatestCards(spark, get_empty_output_dir(spark, out_dir, "latest-cards"))
    cards = _merge_history(
        table, read_table(spark, data_dir, "listing_pages"), n_batches
    )
    return cards.select(*CARD_KEY, "page_id", "name", "price", "url")


def resume_page_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Load all fetches in batches, recovering from a simulated mid-batch failure, and report what was stored per fetch.

    The first loader stops after writing a batch's listings but before recording its pages. The second resumes from
    that batch and completes the load. The third reruns the full input, which is a no-op.
    """
    table_dir = get_empty_output_dir(spark, out_dir, "page-load")
    fetches = read_table(spark, data_dir, "listing_pages")
    batches = split_arrival_batches(fetches, n_batches)
    failed_batch_no = n_batches // 2

    interrupted_loader = PageLoader(spark, table_dir)
    for batch in batches[:failed_batch_no]:
        interrupted_loader.load(batch)
    interrupted_loader.write_listings(batches[failed_batch_no])

    resumed_loader = PageLoader(spark, table_dir)
    for batch in batches[failed_batch_no:]:
        resumed_loader.load(batch)
    PageLoader(spark, table_dir).load(fetches)

    row_counts = (
        resumed_loader.listings()
        .groupBy("page_id")
        .agg(count("*").alias("n_rows"), count("price").alias("n_priced"))
    )
    return (
        resumed_loader.statuses()
        .join(row_counts, "page_id", "left")
        .fillna(0, ["n_rows", "n_priced"])
    )


def backfill_new_selectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selectors: Mapping[str, str] = NEW_SELECTORS,
) -> DataFrame:
    """Load all cards with the default selectors, then use new ones to backfill fields missing after a site change."""
    listings = RepairableListings(
        spark, get_empty_output_dir(spark, out_dir, "backfill")
    )
    fetches = read_table(spark, data_dir, "listing_pages")
    listings.load(fetches)
    listings.backfill(fetches, selectors)
    return listings.read().select("page_id", "pos", *selectors, "n_filled")
