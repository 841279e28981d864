"""Streaming jobs that incrementally update the page archive and search index, so searches never wait for a rebuild."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardmill.incremental.offer_index import OfferIndex
from cardmill.options import ATTRIBUTE_FACETS
from cardmill.sources.page_archive import PageArchive
from cardmill.sources.schemas import (
    CARD_KEY,
    CARD_KEY_SCHEMA,
    FETCH_ORDER,
    PAGE_KEY,
    TIME_ORDER,
)
from cardmill.sources.stores import BatchLog
from cardmill.streaming.base import StreamJob, held


class ArchivedPages(StreamJob):
    """Appends each incoming fetch to ``archive`` exactly once. ``read`` filters by country and category."""

    inputs = {
        "listing_pages": (
            *PAGE_KEY,
            *FETCH_ORDER,
            "saved_at",
            "url",
            "ship_to",
            "category_path",
            "html",
        )
    }

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        path: str,
        country: str | None = None,
        category: str | None = None,
    ) -> None:
        super().__init__(spark, inbox, path)
        self.archive = PageArchive(spark, f"{path}/archive")
        self.country = country
        self.category = category

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with held(batch) as fetches_df:
            self.archive.append(fetches_df, batch_id)

    def read(self) -> DataFrame:
        return self.archive.read(self.country, self.category)


class IndexedOffers(StreamJob):
    """Updates ``index`` from separate card and attribute streams. ``read`` returns the configured search's offers.

    Either side can arrive first, with no limit on the delay. A card is searchable by keyword immediately, and by
    attribute once its attributes arrive. Attributes are logged because their card may arrive in a later batch.
    """

    inputs = {
        "listing_texts": (
            *TIME_ORDER,
            "url",
            "name",
            "condition",
            "price",
            "shipping_cost",
        ),
        "listing_attrs": (*CARD_KEY, *ATTRIBUTE_FACETS),
    }

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        path: str,
        query: str | None = None,
        facets: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        super().__init__(spark, inbox, path)
        self.index = OfferIndex(spark, f"{path}/index")
        self.query = query
        self.facets = facets
        schema = ", ".join(
            [CARD_KEY_SCHEMA, *(f"{facet} string" for facet in ATTRIBUTE_FACETS)]
        )
        self._attributes = BatchLog(spark, f"{path}/attributes", schema)

    def transform(self, texts_df: DataFrame, attrs_df: DataFrame) -> DataFrame:
        cards_df = texts_df.withColumn("is_card", lit(True))
        return cards_df.unionByName(
            attrs_df.withColumn("is_card", lit(False)), allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with held(batch) as cached_df:
            self._attributes.append(cached_df.where("NOT is_card"), batch_id)
            attrs_df = self._attributes.read(through=batch_id)
            new_df = self._attributes.read(batch_id - 1, batch_id)
            self.index.update(
                cached_df.where("is_card"), attrs_df, batch_id, late=new_df
            )

    def read(self) -> DataFrame:
        return self.index.search(self.query, self.facets)
