"""Input readers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cardmill.operators.offers import get_current_offers, with_amounts, with_attributes
from cardmill.sources.schemas import FETCH_ORDER, PAGE_KEY
from cardmill.sources.tables import read_table


def read_fetches(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    """Read all fetches, selecting the page key, the fetch ordering columns, the given columns and ``html``."""
    return read_table(spark, data_dir, "listing_pages").select(
        *PAGE_KEY, *FETCH_ORDER, *columns, "html"
    )


def read_offers(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Read each item's current offer with the given card fields and attributes, parsing monetary fields to numbers."""
    offers = with_amounts(
        get_current_offers(read_table(spark, data_dir, "listing_texts"), *fields)
    )
    return (
        with_attributes(
            offers, read_table(spark, data_dir, "listing_attrs"), *attributes
        )
        if attributes
        else offers
    )
