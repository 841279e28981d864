"""Tests for the persisted search index: parity with a full scan, upserts, late data, replays and crash recovery."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import lit

from cardmill.cli import main
from cardmill.incremental import offer_index
from cardmill.incremental.offer_index import OfferIndex
from cardmill.operators import search
from cardmill.options import DEFAULTS
from cardmill.sources import stores
from cardmill.sources.arrivals import deliver
from cardmill.sources.stores import FileLayout
from cardmill.sources.tables import read_table
from cardmill.streaming.indexes import IndexedOffers
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_card_row,
    create_table_df,
    get_executed_plan,
    table_rows,
)


@pytest.fixture(scope="module")
def rough_index(spark, rough_dir, tmp_path_factory):
    """Index the edge-case cards in random order and overlapping batches, using multiple files per table."""
    path = str(tmp_path_factory.mktemp("index"))
    texts = table_rows(rough_dir, "listing_texts")
    shuffled = Random(3).sample(texts, len(texts))
    attributes_df = read_table(spark, rough_dir, "listing_attrs")
    for batch_no, rows in enumerate([shuffled[:200], shuffled[100:]]):
        OfferIndex(spark, path, FileLayout(3, 1)).update(
            create_table_df(spark, "listing_texts", rows), attributes_df, batch_no
        )
    return OfferIndex(spark, path)


def brute_force_search(data_dir: str, query: str | None, facets: dict) -> list[tuple]:
    latest_offers = {}
    for card in sorted(
        table_rows(data_dir, "listing_texts"),
        key=lambda row: (row["seen_at"], brute_force.card_key(row)),
    ):
        attributes = brute_force.attributes(data_dir).get(
            brute_force.card_key(card), {}
        )
        latest_offers[brute_force.item_no(card["url"])] = attributes | card
    return [
        (item_no,)
        for item_no, offer in latest_offers.items()
        if item_no is not None
        and all(
            term in (offer["name"] or "").lower()
            for term in (query or "").lower().split()
        )
        and all(
            not labels or offer.get(facet) in labels for facet, labels in facets.items()
        )
    ]


def feed(index, batch_no, *cards):
    index.update(
        create_table_df(index.spark, "listing_texts", cards),
        create_table_df(index.spark, "listing_attrs", cards),
        batch_no,
    )


def items(index, query=None, **facets) -> list[str]:
    return sorted(row.item_no for row in index.search(query, facets).collect())


@pytest.mark.parametrize(
    ("query", "facets"),
    [
        (None, {}),
        ("a", {"ram": []}),
        ("  APTO\xa0gb apto", {}),
        ("laptop", DEFAULTS.facets),
        (
            "",
            {
                "ram": ["16GB", "8 GB", "8 GB", "nothing"],
                "condition": ["Used", "New"],
                "cpu": [],
            },
        ),
    ],
)
def test_search_matches_full_scan(rough_index, rough_dir, query, facets):
    expected = brute_force_search(rough_dir, query, facets)
    assert expected
    assert_same_rows(rough_index.search(query, facets).select("item_no"), expected)


def test_only_newer_cards_replace_labels_and_interrupted_update_resumes(
    spark, tmp_path
):
    index = OfferIndex(spark, str(tmp_path))
    feed(
        index,
        0,
        make_card_row(0, 1, 2, name="red fox", ram="8 GB"),
        make_card_row(1, 2, 2, name="red hen", ram="8 GB"),
    )
    feed(
        index,
        1,
        make_card_row(2, 1, 3, name="grey fox", ram="16 GB"),
        make_card_row(3, 2, 1, name="late hen"),
    )
    max(tmp_path.glob("bitmaps/commits/*.json")).unlink()
    assert [row.name for row in index.search("fox").collect()] == ["red fox"]

    feed(index, 1, make_card_row(4, 3, 9, name="red replay"))
    assert (items(index, "red"), items(index, "grey"), items(index, ram=["8 GB"])) == (
        ["2"],
        ["1"],
        ["2"],
    )
    files_before_replay = set(tmp_path.rglob("*"))
    feed(index, 0, make_card_row(4, 3, 9, name="red replay"))
    assert set(tmp_path.rglob("*")) == files_before_replay


def test_out_of_order_attributes_join_to_matching_card_but_not_newer_card(
    spark, tmp_path
):
    late, early, stale, superseded = (
        make_card_row(i, i, 1, ram="8 GB") for i in range(1, 5)
    )
    stream = IndexedOffers(spark, f"{tmp_path}/inbox", str(tmp_path))

    def ingest_batch(cards, attributes):
        for table, rows in {
            "listing_texts": cards,
            "listing_attrs": attributes,
        }.items():
            deliver(create_table_df(spark, table, rows), f"{stream.inbox}/{table}")
        stream.catch_up()

    ingest_batch([late, stale, superseded, make_card_row(5, 3, 2)], [early])
    assert (
        items(stream.index) == ["1", "3", "4"]
        and items(stream.index, ram=["8 GB"]) == []
    )
    ingest_batch([early, make_card_row(6, 4, 2)], [stale, superseded])
    assert items(stream.index, ram=["8 GB"]) == ["2"]
    ingest_batch([], [late, late])
    assert items(stream.index) == ["1", "2", "3", "4"] and items(
        stream.index, ram=["8 GB"]
    ) == ["1", "2"]


def test_shared_ngrams_and_hash_collisions_do_not_cause_false_positives(
    spark, tmp_path, monkeypatch
):
    original_label = offer_index._label
    index = OfferIndex(spark, f"{tmp_path}/index")
    constant_hash = lit(0).cast("long")
    monkeypatch.setattr(
        offer_index,
        "_label",
        lambda *args: original_label(*args).withField("label_id", constant_hash),
    )
    feed(
        index,
        0,
        make_card_row(0, 1, name="abc-bcd", ram="4 GB"),
        make_card_row(1, 2, name="xABCDx", ram="8 GB"),
    )
    assert (items(index, "abcd"), items(index, "abcde")) == (["2"], [])

    monkeypatch.setattr("cardmill.cli.build_session", lambda: spark)
    main(
        f"lookup --index {tmp_path}/index --ram 4 --cpu --screen-size --condition --result {tmp_path}/hits".split()
    )
    assert [
        row.item_no for row in spark.read.parquet(f"{tmp_path}/hits").collect()
    ] == ["1"]


def test_rare_term_search_prunes_files_and_price_update_does_not_rewrite_postings(
    spark, tmp_path, monkeypatch
):
    index = OfferIndex(spark, str(tmp_path), FileLayout(n_files=24, min_rows=1))
    scanned_paths = set()
    original_read_paths = stores.read_paths
    cards = [
        make_card_row(
            i, i, name=f"Laptop {'zqxj' if i == 77 else i * 7919}", ram="8 GB"
        )
        for i in range(2000)
    ]
    feed(index, 0, *cards)
    n_files = len(list(tmp_path.glob("[bgo]*/data/*/rows/*/*.parquet")))
    with monkeypatch.context() as patch:
        patch.setattr(
            stores,
            "read_paths",
            lambda *args: scanned_paths.update(args[2]) or original_read_paths(*args),
        )
        assert items(index, "ZQXJ", ram=["8 GB"]) == ["77"]
    assert (
        all(Path(path).is_file() for path in scanned_paths)
        and len(scanned_paths) <= 5
        and n_files >= 70
    )

    posting_dirs = set(tmp_path.glob("[bg]*/data/*/rows"))
    feed(index, 1, cards[77] | {"pos": 9999, "price": "$5"})
    assert (
        set(tmp_path.glob("[bg]*/data/*/rows")) == posting_dirs
        and index.search("zqxj").first().price == 5
    )


def test_label_bitmaps_skip_unchanged_offers_and_shuffle_only_by_block(spark):
    offers = [(0, "red fox"), (0, "red fox"), (65, "red hen"), (65, "grey hen")]
    facets = dict.fromkeys(DEFAULTS.facets, lit(None).cast("string"))
    bitmaps_df = offer_index._build_label_bitmaps(
        spark.createDataFrame(offers, "slot bigint, name string").withColumns(facets)
    )
    assert {row.block for row in bitmaps_df.collect()} == {1}
    deltas_df = offer_index._xor_bitmaps(bitmaps_df).where("bits != 0")
    assert (
        get_executed_plan(deltas_df).count("Exchange")
        == get_executed_plan(deltas_df).count("Exchange hashpartitioning(block")
        == 1
    )
    assert_same_rows(
        deltas_df.select("label", "block", "bits"), [("red", 1, 2), ("grey", 1, 2)]
    )


def test_search_rejects_unknown_facet(spark, tmp_path):
    with pytest.raises(ValueError, match="colour"):
        OfferIndex(spark, str(tmp_path)).search("", {"colour": ["red"]})
