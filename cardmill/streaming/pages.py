"""Streaming jobs over saved pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cardmill.functions.money import MONEY_TYPE
from cardmill.operators.cleaning import clean_columns
from cardmill.operators.grouping import get_latest_by_key
from cardmill.operators.pagination import HAS_NEXT, compute_crawl_progress
from cardmill.operators.parsing import parse_pages
from cardmill.operators.records import (
    get_failed_pages,
    parse_with_errors,
    build_visible_extractors,
    extract_visible_values,
)
from cardmill.sources.schemas import FETCH_ORDER, PAGE_KEY
from cardmill.sources.stores import BATCH, BatchLog, FileLayout, KeyedTable
from cardmill.streaming.base import StreamJob, held, merge_updates


class PageListings(StreamJob):
    """Extracts typed listings from each incoming fetch and routes unparseable fetches to ``quarantine``."""

    inputs = {"listing_pages": ("page_id", "crawl_id", "fetched_at", "html")}

    def __init__(self, spark: SparkSession, inbox: str, path: str) -> None:
        super().__init__(spark, inbox, path)
        schema = f"""
            page_id bigint, pos int, crawl_id bigint, fetched_at timestamp_ntz, name string, price {MONEY_TYPE},
            shipping_cost {MONEY_TYPE}, condition string, url string, time_left string, seller_name string"""
        self.listings = BatchLog(spark, f"{path}/listings", schema)
        self.quarantine = BatchLog(
            spark, f"{path}/quarantine", "page_id bigint, reason string"
        )

    def transform(self, fetches_df: DataFrame) -> DataFrame:
        return parse_with_errors(fetches_df, build_visible_extractors())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with held(batch) as pages_df:
            self.listings.append(
                clean_columns(
                    extract_visible_values(
                        pages_df, "page_id", "crawl_id", "fetched_at"
                    )
                ),
                batch_id,
            )
            self.quarantine.append(get_failed_pages(pages_df), batch_id)

    def read(self) -> DataFrame:
        return self.listings.read().drop(BATCH)


class CrawlProgress(StreamJob):
    """Tracks the progress of each crawl. Pages may arrive out of order.

    State is keyed by page rather than by crawl, so a very long crawl is spread across all state partitions.
    """

    inputs = {"listing_pages": (*PAGE_KEY, *FETCH_ORDER, "html")}
    aggregates = True

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        path: str,
        layout: FileLayout = FileLayout(),
    ) -> None:
        super().__init__(spark, inbox, path)
        page_schema = "crawl_id bigint, page_no int, has_next boolean, n_fetches bigint"
        progress_schema = "crawl_id bigint, n_fetches bigint, n_pages bigint, reached int, finished boolean"
        self.pages = KeyedTable(spark, f"{path}/pages", page_schema, PAGE_KEY, layout)
        self.crawls = KeyedTable(
            spark, f"{path}/crawls", progress_schema, ["crawl_id"], layout
        )

    def transform(self, fetches_df: DataFrame) -> DataFrame:
        links_df = parse_pages(fetches_df, HAS_NEXT)
        return get_latest_by_key(
            links_df, PAGE_KEY, FETCH_ORDER, count("*").alias("n_fetches")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        merge_updates(self.pages, batch, batch_id)
        agg_exprs = F.sum("n_fetches").alias("n_fetches"), count("*").alias("n_pages")
        with held(
            self.pages.read(keys=self.pages.changed_in(batch_id).select("crawl_id"))
        ) as pages_df:
            self.crawls.replace(
                pages_df.groupBy("crawl_id")
                .agg(*agg_exprs)
                .join(compute_crawl_progress(pages_df), "crawl_id"),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.crawls.read()
