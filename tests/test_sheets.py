"""Tests for sheets, datasets, page files and other job outputs written to disk."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import upper

from cardmill.plans.cleaning import clean_records
from cardmill.plans.pages import scan_page_folder
from cardmill.plans.scraping import save_search, scrape_to_clean_table, scrape_to_sheet
from cardmill.plans.search import sort_listings, validate_run_options
from cardmill.sources.folders import to_arrow_uri
from cardmill.sources.page_files import read_page_files, write_page_files
from tests import brute_force
from tests.support import assert_same_rows, timestamp_at, make_fetch_row, write_tables


def read_part_files(directory):
    return {file: file.read_bytes() for file in Path(directory).rglob("part-*")}


def test_to_arrow_uri_converts_hadoop_schemes_and_rejects_unsupported_ones():
    assert to_arrow_uri("s3a://bucket/pages") == "s3://bucket/pages"
    with pytest.raises(ValueError, match="cannot reach ftp://"):
        to_arrow_uri("ftp://host/pages")


def test_rerun_appends_to_own_dataset_without_modifying_existing_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        crawls=[{"crawl_id": 1}],
        listing_pages=[make_fetch_row(1, titles=["=1+1", "007"])],
    )
    store_dir = f"{tmp_path}/store"
    first_run_rows = scrape_to_sheet(spark, data_dir, store_dir, "mine").collect()
    assert [row.name for row in first_run_rows] == ["=1+1", "007"]
    original_files = read_part_files(store_dir)
    assert_same_rows(scrape_to_sheet(spark, data_dir, store_dir), first_run_rows)
    assert_same_rows(
        scrape_to_sheet(spark, data_dir, store_dir, "mine"), first_run_rows * 2
    )
    assert original_files.items() <= read_part_files(store_dir).items()


@pytest.mark.parametrize("ids_per_folder", [100, 1])
def test_page_files_round_trip_and_other_files_are_ignored(
    spark, tmp_path, ids_per_folder
):
    pages = {1: "\N{BYTE ORDER MARK}a\r\nя🔥\n", -2: " ", 3: "", 4: None}
    pages_dir = tmp_path / "saved pages"
    pages_df = spark.createDataFrame(pages.items(), "page_id bigint, html string")
    assert write_page_files(pages_df, str(pages_dir), ids_per_folder) == 2
    (pages_dir / "5.txt").write_text("<li class=s-item>")
    (pages_dir / "6.html.part").write_text("<li class=s-item>")
    loaded_df = read_page_files(spark, str(pages_dir), as_utf8=True)
    assert_same_rows(loaded_df.select("page_id", "html"), [(1, pages[1]), (-2, " ")])

    # Synthetic case: a file truncated in the middle of a multibyte UTF-8 character.
    (pages_dir / "7.html").write_bytes("<li class=s-item>я".encode()[:-1])
    assert (
        scan_page_folder(spark, str(pages_dir)).where("page_id = 7").first().n_cards
        == 1
    )


def test_part_files_are_globally_sorted_by_rank(
    spark, rough_dir, tmp_path, like_a_cluster
):
    n_cards = sort_listings(spark, rough_dir, str(tmp_path)).count()
    files = sorted((tmp_path / "listings").glob("part-*"))
    assert len(files) > 1
    assert [
        rank for file in files for rank in pq.read_table(file)["rank"].to_pylist()
    ] == list(range(1, n_cards + 1))


def test_unreadable_latest_fetches_are_quarantined(spark, rough_dir, tmp_path):
    scrape_to_clean_table(spark, rough_dir, str(tmp_path))
    pages = brute_force.get_latest_fetches(brute_force.fetches(rough_dir))
    expected = [
        (page.page_id, "null html" if page.html is None else "blank html")
        for page in pages
        if not brute_force.strip(page.html)
    ]
    assert expected
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected)


def test_valid_runs_are_written_with_defaults_and_never_overwrite_existing_table(
    spark, rough_dir, tmp_path
):
    validate_run_options(spark, rough_dir, str(tmp_path))
    valid_runs = (
        spark.read.parquet(f"{tmp_path}/runs")
        .drop("page_limit", "dataset_id")
        .collect()
    )
    assert valid_runs and all(
        row.valid and None not in tuple(row) for row in valid_runs
    )
    assert all(
        row.errors for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        validate_run_options(spark, rough_dir, str(tmp_path))


def test_cleaners_are_configurable_per_column(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, listing_texts=[{"name": "a, b", "price": "$1", "seller_name": "Ann"}]
    )
    row = clean_records(spark, data_dir, cleaners={"seller_name": upper}).first()
    assert (row.name, row.price, row.seller_name) == ("a b", "$1", "ANN")
