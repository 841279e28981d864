"""Tests for streaming jobs, including out-of-order file arrival and micro-batch replay after a crash."""

from pathlib import Path
from random import Random

import pytest

from cardmill.plans.definitions import list_sql_jobs, load_sql_definition
from cardmill.sources.arrivals import deliver
from cardmill.sources.tables import read_table
from cardmill.streaming.alerts import NewItemAlerts, PriceDropAlerts
from cardmill.streaming.cards import (
    DistinctCards,
    FacetMatches,
    ItemPresence,
    PriceWindows,
)
from cardmill.streaming.pages import CrawlProgress, PageListings
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_card_row,
    make_fetch_row,
    create_table_df,
    run_sql,
    table_rows,
)
from tests.test_page_jobs import EXPECTED

STREAMS = {
    "stream_pages_to_listings": PageListings,
    "stream_crawl_progress": CrawlProgress,
    "stream_distinct_cards": DistinctCards,
    "stream_price_windows": PriceWindows,
    "stream_item_presence": ItemPresence,
    "stream_facet_matches": FacetMatches,
    "stream_price_drop_alerts": PriceDropAlerts,
    "stream_new_item_alerts": NewItemAlerts,
}


def feed(job, **tables):
    for table, rows in tables.items():
        deliver(create_table_df(job.spark, table, rows), f"{job.inbox}/{table}")
    job.catch_up()


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_arrival_order_and_batch_replay(
    spark, rough_dir, tmp_path, name
):
    lookups = (
        {"crawls": read_table(spark, rough_dir, "crawls")}
        if name == "stream_new_item_alerts"
        else {}
    )
    input_rows = {table: table_rows(rough_dir, table) for table in STREAMS[name].inputs}
    shuffled_rows = {
        table: Random(8).sample(rows, len(rows)) for table, rows in input_rows.items()
    }

    crashed_job = STREAMS[name](spark, f"{tmp_path}/inbox", str(tmp_path), **lookups)
    feed(crashed_job, **{table: rows[::2] for table, rows in shuffled_rows.items()})
    # Simulate a crash after the batch is written to the sink but before Spark records it in the commit log.
    for commit_file in Path(tmp_path, "progress", "commits").iterdir():
        commit_file.unlink()
    restarted_job = STREAMS[name](spark, f"{tmp_path}/inbox", str(tmp_path), **lookups)
    feed(restarted_job, **{table: rows[1::2] for table, rows in shuffled_rows.items()})

    if name in list_sql_jobs():
        expected = run_sql(rough_dir, load_sql_definition(name))
        assert_same_rows(restarted_job.read().select(expected.column_names), expected)
    else:
        assert_same_rows(restarted_job.read(), EXPECTED[name](rough_dir))


def test_price_alert_is_inserted_updated_and_retracted(spark, tmp_path):
    job = PriceDropAlerts(spark, f"{tmp_path}/inbox", str(tmp_path))
    for days, prices, expected in [
        ((1, 2), (100, 90), [(100, 90)]),
        ((0,), (200,), [(200, 90)]),
        ((3,), (181,), []),
    ]:
        feed(
            job,
            listing_texts=[
                make_card_row(day, item=7, day=day, price=f"${price}")
                for day, price in zip(days, prices, strict=True)
            ],
        )
        assert job.read().select("peak_price", "current_price").collect() == expected
    assert job.alerts.changed_in(2).first().withdrawn


def test_state_store_uses_rocksdb_and_requested_partitions_without_changing_session_conf(
    spark, tmp_path
):
    job = PriceDropAlerts(spark, f"{tmp_path}/inbox", str(tmp_path))
    original_conf = spark.conf.getAll
    deliver(
        create_table_df(spark, "listing_texts", [make_card_row(item=7, price="$1")]),
        f"{job.inbox}/listing_texts",
    )
    job.catch_up(state_partitions=3)
    assert spark.conf.getAll == original_conf
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*/1.changelog"))) == 3


def test_late_card_merges_two_sessions(spark, tmp_path):
    job = ItemPresence(spark, f"{tmp_path}/inbox", str(tmp_path))
    feed(
        job,
        listing_texts=[
            make_card_row(0, item=7, day=0),
            make_card_row(1, item=7, day=6),
        ],
    )
    assert job.read().count() == 2
    feed(job, listing_texts=[make_card_row(2, item=7, day=3)])
    assert job.read().collect() == [("7", timestamp_at(0), timestamp_at(6), 3, None)]


def test_cards_over_one_day_late_are_routed_to_late_data_table(spark, tmp_path):
    job = PriceWindows(spark, f"{tmp_path}/inbox", str(tmp_path))
    feed(
        job,
        listing_texts=[
            make_card_row(0, saved_at=timestamp_at(1)),
            make_card_row(1, saved_at=timestamp_at(1.0001), name="kept whole"),
        ],
    )
    assert job.too_late.read().select("pos", "name").collect() == [(1, "kept whole")]
    assert [row.n_cards for row in job.read().collect()] == [1] * 4


def test_running_stream_quarantines_blank_pages_across_micro_batches(spark, tmp_path):
    job = PageListings(spark, f"{tmp_path}/inbox", str(tmp_path))
    query = job.start(every="100 milliseconds", max_batch_bytes=1)
    try:
        for fetch_row in (
            make_fetch_row(1, titles="a"),
            make_fetch_row(2, html=None),
            make_fetch_row(3, html="\xa0"),
        ):
            deliver(
                create_table_df(spark, "listing_pages", [fetch_row]),
                f"{job.inbox}/listing_pages",
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().select("page_id", "name").collect() == [(1, "a")]
    assert_same_rows(
        job.quarantine.read().drop("batch"), [(2, "null html"), (3, "blank html")]
    )
    assert job.listings.last_batch() >= 2
