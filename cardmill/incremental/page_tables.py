"""Listing tables loaded incrementally from saved pages."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, size, struct, when

from cardmill.incremental.card_log import distinct_days
from cardmill.operators.pagination import get_latest_fetches
from cardmill.operators.parsing import parse_pages
from cardmill.operators.records import (
    Field,
    parse_with_errors,
    build_visible_extractors,
    extract_visible_values,
)
from cardmill.sources.schemas import FETCH_ORDER, PAGE_KEY, RECORD_FIELDS, RECORD_SCHEMA
from cardmill.sources.stores import BATCH, BatchLog, FileLayout, KeyedTable
from cardmill.workspace import materialize

SAVED_DAY = "saved_day"


class PageLoader:
    """Appends cards from incoming fetches to a listing table, loading each fetch exactly once.

    A load writes its listings first, then marks its pages as finished. If it fails between the two steps, the next
    load recovers the missing statuses from the stored listings, regardless of its own input.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._listings = BatchLog(
            spark,
            f"{path}/listings",
            f"page_id bigint, pos int, {RECORD_SCHEMA}, {SAVED_DAY} date",
        )
        self._finished = BatchLog(
            spark,
            f"{path}/finished",
            f"page_id bigint, status string, {SAVED_DAY} date",
            SAVED_DAY,
        )

    def load(self, fetches: DataFrame) -> None:
        """Load the fetches not yet marked as finished. Nothing is written if there are none."""
        if (statuses := self.write_listings(fetches)) is not None:
            self._finished.append(statuses, self._listings.last_batch())

    def write_listings(self, fetches: DataFrame) -> DataFrame | None:
        """Run the first step of a load: write the cards of unfinished fetches and return their statuses, if any."""
        last_batch = self._recover()
        finished = self._finished.read(partitions=distinct_days(fetches, "saved_at"))
        # Most batches are entirely new or entirely finished, so check the IDs first to avoid shuffling the HTML.
        n_total, n_finished = (
            fetches.join(finished, "page_id", "left")
            .agg(count("*"), count("status"))
            .first()
        )
        if n_finished == n_total:
            return None
        if n_finished:
            fetches = fetches.join(finished, "page_id", "left_anti")
        dated = fetches.select(
            "page_id", col("saved_at").cast("date").alias(SAVED_DAY), "html"
        )
        pages = materialize(parse_with_errors(dated, build_visible_extractors()))
        self._listings.append(
            extract_visible_values(pages, "page_id", SAVED_DAY), last_batch + 1
        )
        status = (
            when(col("fault").isNotNull(), "unreadable")
            .when(size("cards") == 0, "no_cards")
            .otherwise("loaded")
        )
        return pages.withColumn("status", status)

    def listings(self) -> DataFrame:
        """Return the seven visible values of every stored card, keyed by ``page_id`` and ``pos``."""
        return self._listings.read().drop(SAVED_DAY, BATCH)

    def statuses(self) -> DataFrame:
        """Return the status of each finished fetch: ``loaded``, ``no_cards`` or ``unreadable``."""
        return self._finished.read().select("page_id", "status")

    def _recover(self) -> int:
        """Mark the pages of an interrupted batch as finished, and return the last batch number."""
        last_batch = self._listings.last_batch()
        if last_batch > self._finished.last_batch():
            pages = (
                self._listings.read(after=last_batch - 1)
                .select("page_id", SAVED_DAY)
                .distinct()
            )
            self._finished.append(pages.withColumn("status", lit("loaded")), last_batch)
        return last_batch


class LatestCards:
    """Cards from the latest non-empty fetch of each page. A page's cards are stored and replaced as a unit."""

    def __init__(
        self, spark: SparkSession, path: str, layout: FileLayout = FileLayout()
    ) -> None:
        card_ddl = ", ".join(f"{field}: string" for field in RECORD_FIELDS)
        schema = f"crawl_id bigint, page_no int, fetched_at timestamp_ntz, page_id bigint, cards array<struct<{card_ddl}>>"
        self._pages = KeyedTable(spark, path, schema, PAGE_KEY, layout)

    def merge(self, fetches: DataFrame, batch_no: int) -> None:
        """Upsert the latest fetch of each page, ignoring late-arriving older fetches, empty fetches and replays."""
        parsed = parse_pages(
            fetches.select(*PAGE_KEY, *FETCH_ORDER, "html"),
            per_card=build_visible_extractors(),
        )
        stored = self._pages.read(keys=fetches).select(
            *PAGE_KEY, struct(*FETCH_ORDER).alias("stored")
        )
        candidates = get_latest_fetches(parsed.where(size("cards") > 0)).join(
            stored, list(PAGE_KEY), "left"
        )
        is_newer = col("stored").isNull() | (struct(*FETCH_ORDER) > col("stored"))
        self._pages.replace(candidates.where(is_newer), batch_no)

    def read(self) -> DataFrame:
        """Return one row per current card, with the ``page_id`` of its source fetch and its seven visible values."""
        return extract_visible_values(self._pages.read(), *PAGE_KEY, "page_id")


class RepairableListings:
    """A table of visible card values whose nulls can be backfilled using fallback selectors."""

    def __init__(
        self, spark: SparkSession, path: str, layout: FileLayout = FileLayout()
    ) -> None:
        schema = f"page_id bigint, pos int, {RECORD_SCHEMA}, n_filled int"
        self._table = KeyedTable(spark, path, schema, ["page_id", "pos"], layout)

    def load(self, fetches: DataFrame) -> None:
        """Parse the fetches with the default selectors and upsert their cards."""
        parsed = parse_pages(
            fetches.select("page_id", "html"), per_card=build_visible_extractors()
        )
        self._commit(
            extract_visible_values(parsed, "page_id").withColumn("n_filled", lit(0))
        )

    def backfill(self, fetches: DataFrame, selectors: Mapping[str, str]) -> None:
        """Fill null fields using fallback selectors, parsing only affected pages and writing only changed cards."""
        if not selectors or not selectors.keys() <= set(RECORD_FIELDS):
            raise ValueError(
                f"give second selectors for some of {RECORD_FIELDS}, not for {list(selectors)}"
            )
        fields = [
            Field(
                f"second_{name}", selector, attribute="href" if name == "url" else None
            )
            for name, selector in selectors.items()
        ]
        extractors = build_visible_extractors(fields)
        incomplete = self.read().where(
            reduce(or_, (col(name).isNull() for name in selectors))
        )
        pages = fetches.select("page_id", "html").join(
            incomplete.select("page_id").distinct(), "page_id", "left_semi"
        )
        fallback_values = extract_visible_values(
            parse_pages(pages, per_card=extractors), "page_id", fields=fields
        )
        n_new = sum(
            (col(name).isNull() & col(f"second_{name}").isNotNull()).cast("int")
            for name in selectors
        )
        filled_columns = {name: coalesce(name, f"second_{name}") for name in selectors}
        changed = incomplete.join(fallback_values, self._table.key).where(n_new > 0)
        self._commit(
            changed.withColumns({"n_filled": col("n_filled") + n_new, **filled_columns})
        )

    def read(self) -> DataFrame:
        """Return all stored cards. ``n_filled`` is the number of fields backfilled by fallback selectors."""
        return self._table.read()

    def _commit(self, cards: DataFrame) -> None:
        self._table.replace(cards, self._table.last_batch() + 1)
