"""Compare approximate results with exact values from the brute-force reference implementation."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, pairwise
from math import ceil, floor

import pytest
from pyspark.sql.functions import col, explode, sequence

from cardmill.operators.overlap import find_shared_members, find_overlapping_sets
from cardmill.plans import estimates
from tests import brute_force as plain
from tests.support import assert_same_rows, make_card_row, group_rows, write_tables


def test_rolling_items_from_stored_daily_sketches(spark, data_dir, tmp_path):
    cards_by_day = group_rows(
        plain.load_distinct_cards(data_dir), lambda card: card["seen_at"].date()
    )
    weekly_df = estimates.approx_rolling_items(spark, data_dir, str(tmp_path))
    monthly_df = estimates.estimate_rolling_counts(
        spark.read.parquet(f"{tmp_path}/daily"), 30
    )
    for n_days, rows in ((7, weekly_df.collect()), (30, monthly_df.collect())):
        assert sorted(row.day for row in rows) == sorted(cards_by_day)
        for day, *counts in rows:
            cards = [
                card
                for offset in range(n_days)
                for card in cards_by_day.get(day - timedelta(offset), [])
            ]
            expected = [
                len({card[column] for card in cards} - {None})
                for column in ("item_no", "seller_name")
            ]
            assert counts == pytest.approx(expected, rel=0.02)


def test_rolling_counts_are_zero_for_week_without_items_or_sellers(spark, tmp_path):
    cards = [
        make_card_row(0, item=1, day=0, seller_name=""),
        make_card_row(1, day=6),
        make_card_row(2, day=7),
    ]
    result_df = estimates.approx_rolling_items(
        spark, write_tables(tmp_path, listing_texts=cards)
    )
    assert [row[1:] for row in result_df.orderBy("day").collect()] == [
        (1, 1),
        (1, 1),
        (0, 0),
    ]


def test_price_quantiles(spark, data_dir):
    def get_group_key(card):
        day = card["seen_at"].date()
        return day - timedelta(day.weekday()), (
            "N/A" if card["condition"] is None else card["condition"]
        )

    groups = group_rows(
        (
            card
            for card in plain.load_distinct_cards(data_dir)
            if card["price"] is not None
        ),
        get_group_key,
    )
    rows = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(cards)) for key, cards in groups.items()]
    )
    for row in rows:
        prices = sorted(card["price"] for card in groups[row.week, row.condition])
        for name, quantile in estimates.QUANTILES.items():
            min_rank = floor((quantile - 0.005) * len(prices))
            max_rank = ceil((quantile + 0.005) * len(prices))
            assert row[name] in prices[max(min_rank - 1, 0) : max_rank]


def test_title_phrases(spark, data_dir):
    bigram_counts = Counter(
        " ".join(pair)
        for card in plain.load_distinct_cards(data_dir)
        for pair in pairwise(plain.tokenize_words(card["name"]))
    )
    min_count = 0.0015 * bigram_counts.total()
    assert_same_rows(
        estimates.approx_title_phrases(spark, data_dir),
        [entry for entry in bigram_counts.items() if entry[1] >= min_count],
    )


def assert_overlaps_are_close(result_df, sets):
    estimated = {row[:2]: row.overlap for row in result_df.collect()}
    exact = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    }
    assert (
        estimated.keys()
        >= {pair for pair, overlap in exact.items() if overlap >= 0.15}
        != set()
    )
    for pair, overlap in estimated.items():
        assert (
            exact[pair] >= 0.05
            and overlap <= 1
            and overlap == pytest.approx(exact[pair], abs=0.03)
        )


def test_search_overlap(spark, data_dir):
    runs = plain.runs(data_dir)
    cards = (
        card
        for card in plain.load_distinct_cards(data_dir)
        if card["item_no"] and card["crawl_id"] in runs
    )
    cards_by_query = group_rows(
        cards, lambda card: plain.normalize_text(runs[card["crawl_id"]]["search_query"])
    )
    item_sets = {
        query: {card["item_no"] for card in query_cards}
        for query, query_cards in cards_by_query.items()
    }
    assert_overlaps_are_close(
        estimates.approx_search_overlap(spark, data_dir), item_sets
    )


def test_overlap_of_sets_exceeding_sketch_size(spark):
    ranges = {
        "a": (0, 60_000),
        "b": (44_000, 104_000),
        "c": (0, 9_500),
        "d": (0, 60_000),
        "e": (101_000, 130_000),
        "f": (7, 9),
    }
    bounds_df = spark.createDataFrame(
        [(name, *bounds) for name, bounds in ranges.items()],
        "name string, low int, high int",
    )
    members_df = bounds_df.select(
        "name", explode(sequence("low", col("high") - 1)).alias("member")
    )
    sets = {name: set(range(*bounds)) for name, bounds in ranges.items()}
    assert_overlaps_are_close(find_overlapping_sets(members_df, "name", "member"), sets)


def test_member_shared_by_all_small_sets_does_not_cause_quadratic_join(spark):
    def count_shared_members(n_sets):
        # Each set has ten members, including -1. Every second set shares one more member with the previous set.
        member_expr = "CASE WHEN id % 10 = 0 THEN -1 WHEN id % 20 = 11 THEN id - 10 ELSE id END AS hash"
        return find_shared_members(
            spark.range(n_sets * 10).selectExpr("id div 10 AS set", member_expr), 0.1
        ).count()

    assert (count_shared_members(500), count_shared_members(1000)) == (250, 500)
