"""Jobs that filter and summarize saved pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length

from cardmill.operators.grouping import join_lookup
from cardmill.operators.links import build_link_paths
from cardmill.operators.pagination import (
    HAS_NEXT,
    NEXT_URL,
    get_latest_fetches,
    filter_reached_pages,
    within_page_limit,
)
from cardmill.operators.parsing import CARD_SELECTOR, match_count, parse_pages
from cardmill.operators.runs import with_defaults
from cardmill.operators.search import (
    PAGE_LANGUAGE,
    in_category,
    in_language,
    primary_language,
    ships_to,
    with_page_language,
)
from cardmill.options import DEFAULTS
from cardmill.plans.inputs import read_fetches
from cardmill.sources.page_files import read_page_files, write_page_files
from cardmill.sources.schemas import PAGE_KEY
from cardmill.sources.tables import read_table
from cardmill.workspace import materialize, get_output_dir


def _summarize_pages(pages: DataFrame, report_errors: bool = False) -> DataFrame:
    """Replace ``html`` with summary columns: length, language, card count and whether it has a next link."""
    with_length = pages.withColumn("n_chars", length("html").cast("long"))
    extractors = {**PAGE_LANGUAGE, "n_cards": match_count(CARD_SELECTOR), **HAS_NEXT}
    parsed = parse_pages(with_length, extractors, report_errors=report_errors)
    return parsed.withColumn("page_language", primary_language(col("page_language")))


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every saved fetch with its size, language, card count, next-link flag and any parse error."""
    fetches = read_table(spark, data_dir, "listing_pages")
    n_bytes = octet_length("html").cast("long").alias("n_bytes")
    return _summarize_pages(
        fetches.select("page_id", *PAGE_KEY, n_bytes, "html"), report_errors=True
    )


def scan_page_folder(
    spark: SparkSession, folder: str, as_utf8: bool = False
) -> DataFrame:
    """Summarize every HTML file in a folder, using each file's own encoding, or UTF-8 if ``as_utf8`` is set."""
    return _summarize_pages(
        read_page_files(spark, folder, as_utf8=as_utf8).select(
            "page_id", "n_bytes", "html"
        )
    )


def scan_page_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the saved pages as a folder of HTML files and summarize each file."""
    folder = get_output_dir(spark, out_dir, "page-files")
    write_page_files(read_table(spark, data_dir, "listing_pages"), folder)
    return scan_page_folder(spark, folder, as_utf8=True)


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages each crawl reached, accounting for next links, missing pages and its page limit."""
    fetches = read_fetches(spark, data_dir)
    pages = materialize(
        get_latest_fetches(parse_pages(fetches, HAS_NEXT)).select(
            *PAGE_KEY, "page_id", "has_next"
        )
    )
    return filter_reached_pages(
        pages, read_table(spark, data_dir, "crawls").select("crawl_id", "page_limit")
    )


def follow_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each crawl's path from its next-link URLs, handling skipped pages and cycles."""
    fetches = read_fetches(spark, data_dir, "url")
    return build_link_paths(
        materialize(get_latest_fetches(parse_pages(fetches, NEXT_URL)))
    )


def limit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches within their run's page limit. Fetches of unknown runs have no limit."""
    limits = read_table(spark, data_dir, "crawls").select("crawl_id", "page_limit")
    fetches = join_lookup(
        read_table(spark, data_dir, "listing_pages"), limits, ["crawl_id"], "left"
    )
    return fetches.where(within_page_limit(col("page_limit"))).select(
        "page_id", *PAGE_KEY, "page_limit"
    )


def filter_category(
    spark: SparkSession, data_dir: str, category: str = DEFAULTS.category
) -> DataFrame:
    """Return the fetches whose category path contains ``category`` at any level."""
    fetches = read_table(spark, data_dir, "listing_pages")
    return fetches.where(in_category(category)).select(
        "page_id", *PAGE_KEY, "category_path"
    )


def filter_ship_to(
    spark: SparkSession, data_dir: str, country: str = DEFAULTS.country
) -> DataFrame:
    """Return the fetches whose prices and shipping were shown for the given destination country."""
    return (
        read_table(spark, data_dir, "listing_pages")
        .where(ships_to(country))
        .select("page_id", *PAGE_KEY, "ship_to")
    )


def filter_language(
    spark: SparkSession, data_dir: str, lang: str = DEFAULTS.lang
) -> DataFrame:
    """Return the web pages whose declared language matches ``lang``, ignoring the region subtag."""
    return with_page_language(read_table(spark, data_dir, "pages")).where(
        in_language(lang)
    )


def filter_pages_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches that match the language, destination and category requested by their run."""
    fetches = read_table(spark, data_dir, "listing_pages").select(
        "page_id", *PAGE_KEY, "ship_to", "category_path", "html"
    )
    runs = with_defaults(
        read_table(spark, data_dir, "crawls").select(
            "crawl_id", "lang", "country", "category"
        )
    )
    return (
        join_lookup(with_page_language(fetches), runs, ["crawl_id"])
        .where(
            in_language(col("lang"))
            & ships_to(col("country"))
            & in_category(col("category"))
        )
        .select("page_id", *PAGE_KEY, "page_language", "ship_to")
    )
