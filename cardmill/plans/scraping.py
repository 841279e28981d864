"""End-to-end jobs that start from saved result pages."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number, when

from cardmill.functions.columns import alias_columns_safely
from cardmill.operators.cleaning import clean_listings
from cardmill.operators.offers import with_amounts
from cardmill.operators.pagination import (
    HAS_NEXT,
    get_latest_fetches,
    filter_reached_pages,
    within_page_limit,
    filter_by_run_page_limit,
    prefilter_fetches,
)
from cardmill.operators.parsing import Extractor, parse_pages
from cardmill.operators.records import (
    FALLBACK_PATTERNS,
    FIELDS,
    SELECTORS,
    Field,
    build_fallback_extractors,
    get_failed_pages,
    extract_field_values,
    parse_with_errors,
    build_record_extractors,
    extract_card_records,
    build_visible_extractors,
    extract_visible_values,
    clean_matches,
)
from cardmill.operators.runs import (
    check_options,
    run_sort_key,
    saved_searches,
    with_defaults,
)
from cardmill.operators.search import (
    PAGE_LANGUAGE,
    in_category,
    in_language,
    search,
    ships_to,
    matches_saved_search,
    sort_key,
    with_run_sort_key,
)
from cardmill.options import DEFAULTS, RunOptions
from cardmill.plans.inputs import read_fetches
from cardmill.sources.datasets import DatasetStore
from cardmill.sources.page_files import read_page_files
from cardmill.sources.schemas import CARD_KEY, FETCH_ORDER, PAGE_KEY, RECORD_FIELDS
from cardmill.sources.sheets import (
    PLACE_COLUMNS,
    SHEET_COLUMNS,
    append_csv_sheet,
    sheet_folder,
)
from cardmill.sources.tables import read_table, write_table
from cardmill.workspace import materialize, get_output_dir

logger = logging.getLogger(__name__)

PAGE_FILE_NAMES = "*.{htm,html,HTM,HTML}"

# CSS selectors for additional fields on the marketplace's cards.
EXTRA_SELECTORS = {
    "old_price": ".s-item__price-old",
    "perks": "ul.perks li",
    "badge": "span.tag",
}

# Aliases of the seven standard fields, for jobs that filter and sort on a card's visible values but save its record.
_CELL_FIELDS = [replace(field, name=f"cell_{field.name}") for field in FIELDS]
_CELL_NAMES = {
    cell.name: field.name for cell, field in zip(_CELL_FIELDS, FIELDS, strict=True)
}


def scrape_to_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dataset_id: str | None = None,
) -> DataFrame:
    """Extract seven-field records from the pages each run reached and append them to the run's sheet.

    Sheets are written to ``dataset_id`` in the store at ``out_dir``, or to a new dataset. Returns the full dataset
    after the append. Pages that fail to parse are listed in ``reports/failed_pages``.
    """
    store = DatasetStore(spark, get_output_dir(spark, out_dir, "datasets"))
    runs = with_defaults(
        read_table(spark, data_dir, "crawls").select(
            "crawl_id", "page_limit", "sheet_name"
        )
    )
    fetches = prefilter_fetches(read_fetches(spark, data_dir), runs)
    pages = materialize(
        get_latest_fetches(
            parse_with_errors(fetches, build_record_extractors(), HAS_NEXT)
        )
    )
    _write_report(
        get_failed_pages(filter_by_run_page_limit(pages, runs)), store, "failed_pages"
    )
    append_result = store.append(
        extract_card_records(
            filter_reached_pages(pages, runs, "inner"), "sheet_name", *PAGE_KEY
        ),
        dataset_id,
    )
    return store.read(append_result.dataset_id).select(*SHEET_COLUMNS)


def append_search_results(
    spark: SparkSession,
    data_dir: str,
    store: DatasetStore,
    dataset_id: str | None = None,
) -> str:
    """Apply each run's search to its pages, append the results to its sheet, and return the dataset ID.

    Creates a new dataset if ``dataset_id`` is omitted. Runs are saved in order of start time, each in its own sort
    order. Runs with invalid options are listed in the store's ``reports/rejected_runs``, and pages that fail to
    parse in ``reports/failed_pages``.
    """
    checked_runs = check_options(read_table(spark, data_dir, "crawls"))
    _write_report(
        checked_runs.where(~col("valid")).select("crawl_id", "errors"),
        store,
        "rejected_runs",
    )
    searches = saved_searches(
        checked_runs.where("valid"),
        "started_at",
        "sheet_name",
        "lang",
        "country",
        "category",
    )

    fetches = prefilter_fetches(
        read_fetches(spark, data_dir, "ship_to", "category_path"), searches
    )
    parsed = parse_with_errors(
        fetches,
        build_visible_extractors() | build_record_extractors(_CELL_FIELDS),
        HAS_NEXT | PAGE_LANGUAGE,
    )
    pages = materialize(get_latest_fetches(parsed))
    _write_report(
        get_failed_pages(filter_by_run_page_limit(pages, searches)),
        store,
        "failed_pages",
    )
    matches_options = (
        ships_to(col("country"))
        & in_category(col("category"))
        & in_language(col("lang"))
    )
    visible_values = extract_visible_values(
        filter_reached_pages(pages, searches, "inner").where(matches_options),
        *PAGE_KEY,
        "terms",
        "wanted_condition",
    )

    cards = with_amounts(
        clean_matches(visible_values.where(matches_saved_search()), _CELL_FIELDS)
    )
    cards = cards.select(*CARD_KEY, "price", "total", "seconds_left", *_CELL_NAMES)
    results = with_run_sort_key(
        cards, read_table(spark, data_dir, "listing_attrs"), searches
    )
    sheet_rows = results.select(
        "sheet_name",
        run_sort_key(col("sort_key")).alias("sort_key"),
        *CARD_KEY,
        *_CELL_NAMES,
    )
    return store.append(
        sheet_rows.withColumnsRenamed(_CELL_NAMES), dataset_id
    ).dataset_id


def save_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dataset_id: str | None = None,
) -> DataFrame:
    """Search each crawl's saved pages and append the matching listings to its sheet in its sort order.

    Sheets are written to ``dataset_id`` in the store at ``out_dir``, or to a new dataset, whose ID is logged. Returns
    the full dataset after the append, with rows numbered per sheet.
    """
    store = DatasetStore(spark, get_output_dir(spark, out_dir, "datasets"))
    dataset_id = append_search_results(spark, data_dir, store, dataset_id)
    logger.info("saved to dataset %s in %s", dataset_id, store.root)
    return store.read_numbered(dataset_id).drop("append_no")


def save_extra_fields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selectors: Mapping[str, str] = EXTRA_SELECTORS,
    dataset_id: str | None = None,
    sheet_name: str = DEFAULTS.sheet_name,
) -> DataFrame:
    """Append all cards with the standard fields, then again with extra fields, and return the widened sheet.

    ``selectors`` maps extra field names to CSS selectors within a card. These fields are null in earlier rows. A name
    may be any string that does not exactly match another column name.
    """
    if conflicts := selectors.keys() & {
        *PLACE_COLUMNS,
        *RECORD_FIELDS,
        "row_no",
        "append_no",
    }:
        raise ValueError(
            f"these names cannot be given to further fields: {sorted(conflicts)}"
        )
    fields = [*FIELDS, *(Field(name, selector) for name, selector in selectors.items())]
    pages = materialize(
        get_latest_fetches(
            parse_pages(
                read_fetches(spark, data_dir), per_card=build_record_extractors(fields)
            )
        )
    )
    listings, columns = alias_columns_safely(
        extract_card_records(pages, *PAGE_KEY, fields=fields)
    )
    columns["sheet_name"] = lit(sheet_name)
    store = DatasetStore(spark, get_output_dir(spark, out_dir, "datasets"))
    for names in (SHEET_COLUMNS, (*SHEET_COLUMNS, *selectors)):
        dataset_id = store.append(
            listings.select(*map(columns.get, names)).toDF(*names), dataset_id
        ).dataset_id
    sheet, columns = alias_columns_safely(
        store.read_numbered(dataset_id, sheet_name, list(selectors))
    )
    return sheet.select(
        *(
            column.alias(name)
            for name, column in columns.items()
            if name != "sheet_name"
        )
    )


def _write_report(rows: DataFrame, store: DatasetStore, name: str) -> None:
    rows.write.parquet(f"{store.root}/reports/{name}/save={uuid.uuid4().hex}")


def scrape_to_clean_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cards from each page's latest fetch as typed ``listings``, and unparseable pages to ``quarantine``."""
    out_dir = get_output_dir(spark, out_dir, "clean-listings")
    fetches = read_fetches(spark, data_dir)
    pages = materialize(
        get_latest_fetches(parse_with_errors(fetches, build_visible_extractors()))
    )
    write_table(get_failed_pages(pages), f"{out_dir}/quarantine")
    visible_values = extract_visible_values(pages, *PAGE_KEY, "page_id").select(
        *CARD_KEY, "page_id", *RECORD_FIELDS
    )
    return write_table(
        clean_listings(visible_values, read_table(spark, data_dir, "lexicon")),
        f"{out_dir}/listings",
    )


def scrape_with_fallback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selectors: Mapping[str, str] | None = None,
    fallback: Mapping[str, Sequence[str]] | None = FALLBACK_PATTERNS,
) -> DataFrame:
    """Extract price, shipping and condition, falling back to the card's text when a selector finds nothing.

    ``fallback=None`` disables the fallback. Pages that fail to parse are listed in ``failed_pages``.
    """
    selectors = selectors or {field: SELECTORS[field] for field in FALLBACK_PATTERNS}
    extractors = build_fallback_extractors(selectors)
    fetches = read_table(spark, data_dir, "listing_pages").select("page_id", "html")
    pages = materialize(parse_with_errors(fetches, extractors))
    write_table(
        get_failed_pages(pages),
        f"{get_output_dir(spark, out_dir, 'fallback')}/failed_pages",
    )
    return extract_field_values(pages, "page_id", fields=selectors, fallback=fallback)


def scrape_page_folder(
    spark: SparkSession, folder: str, names: str = PAGE_FILE_NAMES
) -> DataFrame:
    """Return each card's visible values, file path and encoding from a folder of saved pages in any encoding."""
    files = read_page_files(spark, folder, names).drop("n_bytes")
    cards = extract_visible_values(
        parse_pages(files, per_card=build_visible_extractors()),
        "page_id",
        "path",
        "encoding",
    )
    return cards.select("page_id", "pos", "encoding", *RECORD_FIELDS, "path")


def search_pages(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions,
    also: Mapping[str, Extractor] | None = None,
) -> DataFrame:
    """Search the saved pages using ``options`` and return each match's visible text, attributes and ``also`` fields.

    Language, destination and category filters must not drop pages before pagination, or they would look like gaps.
    """
    matches_options = (ships_to(options.country) & in_category(options.category)).alias(
        "applies"
    )
    fetches = read_fetches(spark, data_dir, matches_options).where(
        within_page_limit(options.page_limit)
    )
    parsed = parse_pages(
        fetches,
        HAS_NEXT | PAGE_LANGUAGE,
        {**build_visible_extractors(), **(also or {})},
        cards_if="applies",
    )
    cards_in_language = when(in_language(options.lang), col("cards")).alias("cards")
    pages = materialize(
        get_latest_fetches(
            parsed.select(*PAGE_KEY, *FETCH_ORDER, "has_next", cards_in_language)
        )
    )
    cards = extract_visible_values(filter_reached_pages(pages), *PAGE_KEY)
    return search(
        cards,
        read_table(spark, data_dir, "listing_attrs"),
        options.search_query,
        options.facets,
    )


def export_search(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    options: RunOptions,
    account_id: int = 0,
) -> str:
    """Run one search over all saved pages, append the sorted records to a CSV sheet, and return its folder."""
    results = clean_matches(
        search_pages(spark, data_dir, options, build_record_extractors(_CELL_FIELDS)),
        _CELL_FIELDS,
    )
    sorted_results = materialize(with_amounts(results)).orderBy(
        sort_key(options.price_order), *CARD_KEY
    )
    store = DatasetStore(spark, store_dir)
    sheet_location = (
        store.csv_path,
        store.choose_dataset(account_id, options.dataset_id, options.new_table),
        options.sheet_name,
    )
    append_csv_sheet(
        sorted_results.select(*_CELL_NAMES).withColumnsRenamed(_CELL_NAMES),
        *sheet_location,
    )
    return sheet_folder(*sheet_location)


def default_search_cheapest(
    spark: SparkSession, data_dir: str, n: int = 20, **run_options
) -> DataFrame:
    """Search raw pages for the top ``n`` listings with a known total, by default the cheapest including shipping.

    ``run_options`` are the fields of ``RunOptions`` and are validated before any data is read.
    """
    options = RunOptions(**run_options)
    sort_columns = [sort_key(options.price_order), *CARD_KEY]
    priced = with_amounts(search_pages(spark, data_dir, options)).where(
        col("total").isNotNull()
    )
    top_listings = priced.orderBy(*sort_columns).limit(n)
    # The unpartitioned window processes only the n rows left by the distributed top-n.
    rank = row_number().over(Window.orderBy(*sort_columns)).cast("long").alias("rank")
    return top_listings.select(
        rank, *CARD_KEY, "name", "url", "price", "shipping_cost", "total"
    )
