"""Filter a crawl's saved pages by latest fetch, page limit and consecutive reachability from page 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
)

from cardmill.operators.grouping import join_lookup, get_latest_by_key
from cardmill.operators.parsing import first_attribute, is_visible
from cardmill.sources.schemas import FETCH_ORDER, PAGE_KEY
from cardmill.workspace import estimate_size_bytes

NEXT_LINK = "a.pagination__next"
HAS_NEXT = {"has_next": is_visible(NEXT_LINK)}
NEXT_URL = {"next_url": first_attribute(NEXT_LINK, "href", visible_only=True)}


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch of each page. Call this after parsing to avoid shuffling raw HTML."""
    return get_latest_by_key(fetches, PAGE_KEY, FETCH_ORDER)


def within_page_limit(page_limit: Column | int | None) -> Column:
    """Check whether a row is within its crawl's first ``page_limit`` pages. A null limit keeps all rows."""
    limit = lit(page_limit).cast("int")
    return limit.isNull() | (col("page_no") <= limit)


def filter_by_run_page_limit(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the pages that belong to one of the runs and are within its ``page_limit``."""
    joined = pages.join(runs.select("crawl_id", "page_limit"), "crawl_id")
    return joined.where(within_page_limit(col("page_limit"))).drop("page_limit")


def prefilter_fetches(fetches: DataFrame, runs: DataFrame) -> DataFrame:
    """Apply ``filter_by_run_page_limit`` before the parse stage if ``runs`` is small enough to broadcast.

    This is only an optimization, so the caller must still apply the limits later. Shuffling raw HTML would cost
    more than it saves.
    """
    can_broadcast = (
        estimate_size_bytes(runs)
        <= fetches.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return (
        filter_by_run_page_limit(fetches, broadcast(runs)) if can_broadcast else fetches
    )


def compute_crawl_progress(pages: DataFrame) -> DataFrame:
    """Compute how far each crawl gets by following ``has_next`` from page 1, given one row per page.

    ``reached`` is the last reachable page, or 0 if page 1 is missing. ``finished`` is true if the crawl ended normally
    and false if it hit a missing page. Each page emits a placeholder row for its successor, and the crawl stops at
    the first page that is missing or has no next link. This takes two aggregations and no sort for any crawl length.
    """
    page_no = col("page_no").cast("long")
    null_has_next = lit(None).cast("boolean").alias("has_next")
    expected_pages = array(
        struct(page_no.alias("page_no"), col("has_next")),
        struct((page_no + 1).alias("page_no"), null_has_next),
        struct(lit(1).cast("long").alias("page_no"), null_has_next),
    )
    stop_pages = (
        pages.select("crawl_id", inline(expected_pages))
        .where(col("page_no") >= 1)
        .groupBy(*PAGE_KEY)
        .agg(F.max("has_next").alias("has_next"))
        .where(~col("has_next").eqNullSafe(True))
        .groupBy("crawl_id")
        .agg(
            F.min("page_no").alias("stop"),
            min_by(col("has_next").isNotNull(), "page_no").alias("finished"),
        )
    )
    last_reached_page = when(col("finished"), col("stop")).otherwise(col("stop") - 1)
    return stop_pages.select(
        "crawl_id", last_reached_page.cast("int").alias("reached"), "finished"
    )


def filter_reached_pages(
    pages: DataFrame, runs: DataFrame | None = None, how: str = "left"
) -> DataFrame:
    """Keep the pages that their crawl reached. ``pages`` is read twice, so materialize it after parsing.

    ``runs`` supplies a ``page_limit`` per ``crawl_id`` and any other columns to add to the pages. With
    ``how="inner"``, crawls missing from ``runs`` are dropped.
    """
    progress = compute_crawl_progress(pages).drop("finished")
    if runs is not None:
        progress = progress.join(runs, "crawl_id", how).withColumn(
            "reached", least("reached", "page_limit")
        )
    joined = join_lookup(pages, progress, ["crawl_id"])
    return joined.where(col("page_no").between(1, col("reached"))).drop(
        "reached", "page_limit"
    )
