"""Tests that Python workers process pages in size-limited Arrow batches, regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, format_string, lit, repeat, when

from cardmill.batches import (
    BATCH_BYTES,
    ARROW_BATCH_BYTES_CONF,
    SLICE_BYTES,
    slice_batches,
)
from cardmill.learning.entities import recover_fields, train_entity_model
from cardmill.operators.parsing import first_visible_text, parse_pages
from cardmill.plans.catalog import JOBS
from cardmill.sources.encodings import decode_pages
from cardmill.sources.page_files import write_page_files
from cardmill.sources.schemas import SCHEMAS

PAGE_BYTES = 2**14
PAGE_JOBS = [
    "repair_selectors",
    "save_search",
    "scrape_to_sheet",
    "scrape_to_clean_table",
    "explode_listings",
    "learned_entity_fallback",
    "default_search_cheapest",
    "scrape_with_fallback",
    "follow_pagination",
    "card_class_census",
    "listing_records",
]


@pytest.fixture
def pages(spark):
    """Return 16 MB of pages in a single partition, in a new session with no Arrow batch size limit configured."""
    html = format_string("<p>%d</p>%s", "id", repeat(lit("x"), PAGE_BYTES))
    return (
        spark.newSession()
        .range(1000, numPartitions=1)
        .select(col("id").alias("page_id"), html.alias("html"))
    )


def get_max_batch_bytes(df) -> int:
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    return (
        df.mapInArrow(get_batch_sizes, "n_bytes bigint")
        .agg(F.max("n_bytes"))
        .first()[0]
    )


def test_slice_batches_preserves_rows_and_order_with_oversized_row():
    html = [
        None,
        "a" * 3 * SLICE_BYTES,
        "",
        "é" * (SLICE_BYTES // 4),
        "b" * (SLICE_BYTES // 2),
        None,
    ]
    batch = pa.record_batch({"html": html})
    assert [
        batch_slice["html"].to_pylist()
        for batch_slice in slice_batches([batch[:0], batch], "html")
    ] == [html[:2], html[2:5], html[5:]]


def test_parse_pages_limits_batch_size(pages):
    parsed_df = parse_pages(pages, {"number": first_visible_text("p")})
    assert sorted(parsed_df.collect()) == [(i, str(i)) for i in range(1000)]
    assert get_max_batch_bytes(pages) < BATCH_BYTES + 2 * PAGE_BYTES


def test_decode_pages_limits_batch_size(pages):
    decoded_df = decode_pages(
        pages.select("page_id", col("html").cast("binary").alias("content"))
    )
    assert decoded_df.select(pages.columns).collect() == pages.collect()
    assert get_max_batch_bytes(pages) < BATCH_BYTES + 2 * PAGE_BYTES


def test_write_page_files_limits_batch_size(pages, tmp_path):
    assert write_page_files(pages, str(tmp_path)) == 1000
    assert get_max_batch_bytes(pages) < BATCH_BYTES + 2 * PAGE_BYTES


def test_parse_pages_preserves_session_batch_limit_and_passthrough_columns(pages):
    pages.sparkSession.conf.set(ARROW_BATCH_BYTES_CONF, "32m")
    path = when(
        col("page_id") % 3 > 0, array(lit("root"), col("page_id").cast("string"))
    )
    parsed_df = parse_pages(
        pages.withColumn("path", path), {"number": first_visible_text("p")}
    )
    assert sorted(parsed_df.collect()) == [
        (i, ["root", str(i)] if i % 3 else None, str(i)) for i in range(1000)
    ]
    assert get_max_batch_bytes(pages) > 1000 * PAGE_BYTES


def test_recover_fields_processes_cards_independently_in_one_python_stage(
    spark, tmp_path, monkeypatch
):
    training_rows = [
        (card_id, "$12.50", [("price", 0, 6)], False) for card_id in range(10)
    ]
    train_entity_model(
        spark.createDataFrame(training_rows, SCHEMAS["tagged_cards"]),
        f"{tmp_path}/model",
    )
    # Synthetic cards: one complete, then three missing the price CSS class, two of which are in a hidden list.
    card_prefix = '<li class="s-item"><i class="s-item__shipping s-item__subtitle"><i class="SECONDARY_INFO"></i></i>'
    prices = [
        '<b class="s-item__price">$10.50</b>',
        "<p><b>$11.50</b></p>",
        "$12.50",
        "<b hidden>$13.50</b>",
    ]
    cards = [f"{card_prefix}{price}</li>" for price in prices]
    html = "<ul>{}{}</ul><ul hidden>{}{}</ul>".format(*cards)
    fetches_df = spark.createDataFrame(
        [(1, html), (2, None)], "page_id bigint, html string"
    )
    calls = []
    original_map_in_arrow = type(fetches_df).mapInArrow

    def spy_map_in_arrow(df, function, schema):
        calls.append(function)
        return original_map_in_arrow(df, function, schema)

    monkeypatch.setattr(type(fetches_df), "mapInArrow", spy_map_in_arrow)
    assert sorted(recover_fields(fetches_df, f"{tmp_path}/model").collect()) == [
        (1, 1, "price", "$11.50", "<b>$11.50</b>"),
        (1, 2, "price", "$12.50", cards[2]),
        (1, 3, "price", None, "N/A"),
    ]
    assert len(calls) == 1


@pytest.mark.parametrize("job", PAGE_JOBS)
def test_job_sets_batch_limit_before_parsing(spark, empty_dir, monkeypatch, job):
    def raise_with_batch_limit(df, *_):
        raise InterruptedError(df.sparkSession.conf.get(ARROW_BATCH_BYTES_CONF))

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", raise_with_batch_limit)
    with pytest.raises(InterruptedError, match=f"^{BATCH_BYTES}$"):
        JOBS[job](spark.newSession(), empty_dir)
