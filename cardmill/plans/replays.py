"""Jobs that replay historical data through a streaming job to bootstrap its state.

Historical data is moved to ``<out_dir>/inbox`` in batches, in arrival order. The stream is stopped after every batch
and restarted from its checkpoint, so it can later resume with live files in the same way.
"""

from pyspark.sql import DataFrame, SparkSession

from cardmill.sources.arrivals import DEFAULT_BATCHES, release, stage_batches
from cardmill.sources.tables import read_table
from cardmill.streaming.alerts import NewItemAlerts, PriceDropAlerts
from cardmill.streaming.base import STATE_PARTITIONS, StreamJob
from cardmill.streaming.cards import (
    DistinctCards,
    FacetMatches,
    ItemPresence,
    PriceWindows,
)
from cardmill.streaming.pages import CrawlProgress, PageListings
from cardmill.workspace import get_empty_output_dir


def replay(
    job_type: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
    state_partitions: int = STATE_PARTITIONS,
    **arguments,
) -> DataFrame:
    """Replay a streaming job's input tables and return its result. ``arguments`` are passed to its constructor."""
    job_dir = get_empty_output_dir(spark, out_dir, "stream")
    job = job_type(spark, f"{job_dir}/inbox", job_dir, **arguments)
    for table, columns in job.inputs.items():
        stage_batches(
            read_table(spark, data_dir, table),
            columns,
            f"{job_dir}/staged/{table}",
            n_batches,
        )
    for batch_no in range(n_batches):
        for table in job.inputs:
            release(
                spark, f"{job_dir}/staged/{table}", batch_no, f"{job.inbox}/{table}"
            )
        job.catch_up(state_partitions=state_partitions)
    return job.read()


def stream_pages_to_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract typed listings as pages arrive, appending each fetch's cards exactly once."""
    return replay(PageListings, spark, data_dir, out_dir)


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Track each crawl's progress as its pages arrive out of order."""
    return replay(
        CrawlProgress, spark, data_dir, out_dir, state_partitions=state_partitions
    )


def stream_distinct_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream of card texts so that redelivered cards are stored only once."""
    cards = replay(DistinctCards, spark, data_dir, out_dir)
    return cards.select("crawl_id", "page_no", "pos", "seen_at", "name", "price", "url")


def stream_price_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate prices by condition in 24-hour windows sliding every six hours, quarantining cards over a day late."""
    return replay(PriceWindows, spark, data_dir, out_dir)


def stream_item_presence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each item's observations, ending a session after a gap of more than 72 hours."""
    return replay(ItemPresence, spark, data_dir, out_dir)


def stream_facet_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join cards to attributes saved within an hour of them and emit those that match the default facets."""
    return replay(FacetMatches, spark, data_dir, out_dir)


def stream_price_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> DataFrame:
    """Maintain a live list of the items whose current price is at least 10% below their peak price."""
    return replay(
        PriceDropAlerts, spark, data_dir, out_dir, state_partitions=state_partitions
    )


def stream_new_item_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one alert per account for each new item found for its keywords."""
    return replay(
        NewItemAlerts,
        spark,
        data_dir,
        out_dir,
        crawls=read_table(spark, data_dir, "crawls"),
    )
