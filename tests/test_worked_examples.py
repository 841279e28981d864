"""Edge-case tests with small inputs and hand-computed results: ties, nulls, even-count medians and date boundaries."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cardmill.plans.catalog import JOBS
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    make_card_row,
    make_fetch_row,
    write_tables,
)

RYZEN = "AMD Ryzen 5"
FREE_SHIPPING = "Free shipping"
MATCHING_ATTRIBUTES = {
    "cpu": RYZEN,
    "ram": "16 GB",
    "screen_size": "14-14.9 in",
    "condition": "New",
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables. ``cards`` populates both ``listing_texts`` and ``listing_attrs``."""

    def run_job(job, cards=(), **tables):
        return JOBS[job](
            spark,
            write_tables(
                tmp_path, listing_texts=list(cards), listing_attrs=list(cards), **tables
            ),
        )

    return run_job


def make_offers(*rows: dict) -> list[dict]:
    """Build one card per row, with item numbers starting at 1 and default attributes that match all facet filters."""
    return [
        make_card_row(item_no, item=item_no, **(MATCHING_ATTRIBUTES | row))
        for item_no, row in enumerate(rows, 1)
    ]


def make_price_rows(*amounts, **overrides) -> list[dict]:
    return [
        {"price": f"${amount}", "shipping_cost": FREE_SHIPPING, **overrides}
        for amount in amounts
    ]


def test_saved_searches_sort_nulls_last_and_break_ties_by_position(run):
    crawls = [
        {
            "crawl_id": 1,
            "search_query": " 100% ssd",
            "page_limit": 1,
            "ram": [],
            "price_order": "Price: highest first",
        },
        {"crawl_id": 2, "price_order": "cheap"},
    ]
    match = {"name": "SSD, 100% fine"}
    non_matches = [
        {"name": "SSD 1000"},
        {"name": None},
        match | {"cpu": None},
        match | {"page_no": 2},
        match | {"crawl_id": 2},
    ]
    cards = make_offers(
        match, *make_price_rows(5, 9, 5, ram=None, **match), *non_matches
    )
    expected = [(1, 1, 3, 1), (1, 1, 2, 2), (1, 1, 4, 3), (1, 1, 1, 4)]
    assert_same_rows(run("run_saved_searches", cards * 2, crawls=crawls), expected)


def test_facet_counts_ignore_own_facet_filter(run):
    result_df = run(
        "facet_counts", make_offers({}, {"ram": "16GB"}, {"ram": "16GB", "cpu": None})
    )
    expected = [
        ("ram", "16 GB", 1, 1, True),
        ("ram", "16GB", 2, 1, False),
        ("cpu", RYZEN, 2, 1, True),
        ("screen_size", "14-14.9 in", 3, 1, True),
        ("condition", "New", 3, 1, True),
    ]
    assert_same_rows(result_df, expected)


def test_facet_search_uses_latest_card_per_item(run):
    match = {"name": "ssdLAPTOPS"}
    cards = [
        *make_offers(match | {"screen_size": None}, match | {"ram": "8 GB"}, match),
        make_card_row(9, item=3, day=1, **MATCHING_ATTRIBUTES),
    ]
    assert_same_rows(
        run("facet_search", cards), [("1", "ssdLAPTOPS", "16 GB", None, RYZEN, "New")]
    )


def test_missing_exchange_rate_is_forward_filled_from_last_valid_rate(run):
    quotes = [
        (5, "KZT", "500"),
        (6, "KZT", None),
        (7, "KZT", "0"),
        (9, "KZT", "400"),
        (5, "EUR", "0.5"),
    ]
    rates = [
        {
            "rate_date": date(2024, 3, day),
            "currency": currency,
            "per_usd": rate and Decimal(rate),
        }
        for day, currency, rate in quotes
    ]
    observations = [(0, "1 000 тенге"), (4.9, "1\xa0000 тенге"), (5, "1000тенге")]
    observations += [(1, "EUR 1.200,50"), (0, "$1,000.125 to $5"), (1, "5 €")]
    cards = [
        make_card_row(pos, day=day, price=price)
        for pos, (day, price) in enumerate(observations)
    ]
    assert_same_rows(
        run("prices_in_dollars", cards, exchange_rates=rates).drop(
            "crawl_id", "page_no"
        ),
        [
            (0, "KZT", 1000.0, None),
            (1, "KZT", 1000.0, 2.0),
            (2, "KZT", 1000.0, 2.5),
            (3, "EUR", 1200.5, 2401.0),
            (4, "USD", 1000.125, 1000.125),
            (5, None, None, None),
        ],
    )


def test_auction_end_time_handles_dst_transition(run):
    def on_dst_start_day(hour, minute=0):
        return datetime(2024, 3, 10, hour, minute)

    countdowns = [
        (1, "30m 1h"),
        (1, "2h left"),
        (2, "2h"),
        (1, "2 ч"),
        (1, "1000000001s"),
        (1, None),
    ]
    cards = [
        make_card_row(
            pos, crawl_id=crawl_id, seen_at=on_dst_start_day(5), time_left=text
        )
        for pos, (crawl_id, text) in enumerate(countdowns)
    ]
    assert_same_rows(
        run(
            "clean_time_left", cards, crawls=[{"crawl_id": 2, "time_zone": "Mars/Base"}]
        ).drop("crawl_id", "page_no"),
        [
            (0, 1.5, on_dst_start_day(6, 30), on_dst_start_day(1, 30)),
            (1, 2.0, on_dst_start_day(7), on_dst_start_day(3)),
            (2, 2.0, on_dst_start_day(7), None),
            (3, None, None, None),
            (4, None, None, None),
        ],
    )


def test_pareto_frontier_keeps_tied_offers(run):
    rows = [
        *make_price_rows(100, 100, 101),
        *make_price_rows(100, 99, condition="Used"),
    ]
    rows += [*make_price_rows(100, ram="8 GB"), *make_price_rows(900, ram="32 GB")]
    result_df = run(
        "best_value_frontier",
        make_offers(*rows, *make_price_rows(1, shipping_cost=None)),
    )
    assert sorted(row.item_no for row in result_df.collect()) == ["1", "2", "5", "7"]


def test_price_index_chains_geometric_means_across_missing_week(run):
    observations = [
        (1, 0, 7),
        (1, 6.9, 100),
        (2, 0, 10),
        (1, 7, 800),
        (2, 8, 5),
        (3, 8, 1),
        (1, 21, 50),
        (1, 28, 25),
    ]
    cards = [
        make_card_row(pos, item, day, price=f"${price}")
        for pos, (item, day, price) in enumerate(observations)
    ]
    assert_same_rows(
        run(
            "weekly_price_index",
            [*cards, make_card_row(99, 1, 29, price="$1", time_left="1h")],
        ),
        [
            (date(2024, 3, 4), 2, 0, None, 100.0),
            (date(2024, 3, 11), 3, 2, 2.0, 200.0),
            (date(2024, 3, 25), 1, 0, None, 200.0),
            (date(2024, 4, 1), 1, 1, 0.5, 100.0),
        ],
    )


def test_pacing_audit_counts_tied_timestamps_and_excludes_window_end(run):
    offsets = [30, 32, 33.5, 90, 90]
    fetches = [
        make_fetch_row(i, fetched_at=START + timedelta(seconds=offset))
        for i, offset in enumerate(offsets)
    ]
    result_df = run(
        "crawl_pacing_audit", listing_pages=[*fetches, make_fetch_row(9, crawl_id=2)]
    )
    assert_same_rows(result_df, [(1, 5, 2, 1.75, 4), (2, 1, 0, None, 1)])


def test_run_is_compared_with_previous_non_empty_run(run):
    crawls = [
        {"crawl_id": crawl_id, "account_id": 1, "started_at": timestamp_at(0)}
        for crawl_id in (1, 2, 3)
    ]
    observations = [
        (1, 1, 5),
        (1, 2, 5),
        (1, 3, "?"),
        (1, 4, 5),
        (3, 1, 9),
        (3, 1, 5),
        (3, 2, 4),
        (3, 3, 7),
        (3, 5, "?"),
    ]
    cards = [
        make_card_row(pos, item, crawl_id=crawl_id, price=f"${price}")
        for pos, (crawl_id, item, price) in enumerate(observations)
    ]
    expected = [
        (3, "2", 1, "repriced", 5, 4),
        (3, "4", 1, "gone", 5, None),
        (3, "5", 1, "new", None, None),
    ]
    assert_same_rows(run("run_to_run_changes", cards, crawls=crawls), expected)


def test_auction_near_end_threshold_includes_exactly_one_day(run):
    observations = [
        (1, 0, 10, "3d"),
        (1, 2, 25, "1d"),
        (1, 2.5, 0, "1h"),
        (2, 0, 8, "1d 1s"),
        (3, 0, 8, None),
    ]
    cards = [
        make_card_row(pos, item, day, price=f"${price}", time_left=time_left)
        for pos, (item, day, price, time_left) in enumerate(observations)
    ]
    expected = [
        ("1", 2, 10, 25, 2.5, timestamp_at(3), True),
        ("2", 1, 8, 8, 1.0, timestamp_at(1) + timedelta(seconds=1), False),
    ]
    assert_same_rows(run("auction_last_prices", cards), expected)


def test_price_ties_are_broken_lexicographically_by_item_no(run):
    cards = make_offers(
        *make_price_rows(1, shipping_cost="Free local pickup"),
        *make_price_rows(1, condition="Broken"),
        *make_price_rows(*[5] * 8, 4),
    )
    result_df = run("cheapest_per_configuration", cards).select("rank", "item_no")
    assert_same_rows(result_df, [(1, "11"), (2, "10"), (3, "3")])


def test_rollup_computes_median_at_each_level(run):
    cards = make_offers(
        *make_price_rows(1, 2),
        *make_price_rows(6, 11, condition="Used"),
        *make_price_rows(99, ram=None),
    )
    assert_same_rows(
        run("price_by_configuration", cards),
        [
            (0, "ALL", "ALL", "ALL", 4, 1, 11, 5.0, 4.0),
            (1, RYZEN, "ALL", "ALL", 4, 1, 11, 5.0, 4.0),
            (2, RYZEN, "16 GB", "ALL", 4, 1, 11, 5.0, 4.0),
            (3, RYZEN, "16 GB", "New", 2, 1, 2, 1.5, 1.5),
            (3, RYZEN, "16 GB", "Used", 2, 6, 11, 8.5, 8.5),
        ],
    )


def test_underpriced_listing_is_strictly_below_median_ratio_threshold(run):
    cards = make_offers(
        *make_price_rows("69.99", 70, 99, 101, 200, 300, 0),
        *make_price_rows(1, 900, condition="Used"),
    )
    assert_same_rows(
        run("underpriced_listings", cards), [("1", Decimal("69.99"), 6, 100.0, 0.3001)]
    )


def test_seller_profiles_deduplicate_cards_and_break_ties_by_name(run):
    ann_rows = [
        *make_price_rows(1, seller_name="Ann", condition="Used"),
        *make_price_rows(4, seller_name="Ann", shipping_cost=None),
    ]
    cards = [
        *make_offers(*ann_rows, {}) * 2,
        make_card_row(8, seller_name="ann"),
        make_card_row(9, seller_name="ann"),
    ]
    expected = [
        ("Ann", 2, 0.5, 2, 2.5, 0.5, "New"),
        ("ann", 2, 0.5, 0, None, 0.0, None),
    ]
    assert_same_rows(run("seller_profiles", cards), expected)


def test_surcharges_compare_minimum_shipping_cost_per_item(run):
    observations = [
        (1, 1, FREE_SHIPPING),
        (1, 2, None),
        (2, 1, "+$9.00 shipping"),
        (2, 1, "+$3.00 shipping"),
    ]
    observations += [(2, 2, FREE_SHIPPING), (3, 1, FREE_SHIPPING)]
    cards = [
        make_card_row(pos, item, crawl_id=crawl_id, shipping_cost=text)
        for pos, (crawl_id, item, text) in enumerate(observations)
    ]
    result_df = run(
        "shipping_by_destination",
        cards,
        crawls=[{"crawl_id": 1}, {"crawl_id": 2, "country": "Germany"}],
    )
    assert_same_rows(
        result_df,
        [("United States", 2, 1, 1, None, 1, 0.0), ("Germany", 3, 1, 0, 6.0, 1, 3.0)],
    )


def test_duplicates_within_and_across_pages_are_distinguished(run):
    cards = [
        make_card_row(0, 1),
        make_card_row(0, 1),
        make_card_row(1, 1),
        make_card_row(2, 2),
        make_card_row(0, 2, page_no=2),
        make_card_row(3),
    ]
    assert_same_rows(
        run("repeated_items_per_crawl", [*cards, make_card_row(4, url="/itm/01")]),
        [(1, 7, 6, 1, 3, 2, 1)],
    )


def test_price_format_audit_reports_thousands_separator(run):
    cards = make_offers(
        *({"price": text} for text in ["$1,299.99", "$2,000.00", "$5.50", "7", None])
    )
    expected = [
        ("$9,9.9", 2, 2, 2, 2, "$1,299.99"),
        ("$9.9", 1, 1, 1, 0, "$5.50"),
        ("9", 1, 0, 1, 0, "7"),
    ]
    assert_same_rows(run("price_format_audit", cards), expected)


def test_nulls_are_last_in_all_sort_orders(run):
    paid_shipping_row = {
        "price": "$4",
        "shipping_cost": "+$3.00 shipping",
        "time_left": "1h",
        "listed_at": timestamp_at(1),
    }
    result_df = run(
        "top_listings_by_order",
        make_offers(
            {},
            *make_price_rows(5, time_left="59m", listed_at=timestamp_at(0)),
            paid_shipping_row,
        ),
    )
    items_by_order = {}
    for row in result_df.orderBy("rank").collect():
        items_by_order[row.price_order] = (
            items_by_order.get(row.price_order, "") + row.item_no
        )
    assert items_by_order == {
        "Price + Shipping: lowest first": "231",
        "Price + Shipping: highest first": "321",
        "Price: lowest first": "321",
        "Price: highest first": "231",
        "Ending soonest": "231",
        "Newly listed": "321",
    }


def test_sort_does_not_treat_null_shipping_as_free(run):
    cards = make_offers(
        *make_price_rows(1, shipping_cost=None), *make_price_rows(7, 7, 2)
    )
    assert_same_rows(
        run("sort_listings", cards * 2).select("pos", "rank"),
        [(4, 1), (2, 2), (3, 3), (1, 4)],
    )


def test_title_specs_do_not_match_partial_numbers(run):
    titles = ["16gb ram 1 TB SSD", "8 GB RAM 16GB RAM 12345GB SSD", None]
    cards = make_offers(
        *({"name": title} for title in titles),
        {"name": "4GB RAM", "ram": "many"},
        {"ram": None},
    )
    assert_same_rows(
        run("title_specs", cards),
        [
            ("1", 16, 1000, 16, "agree"),
            ("2", 8, None, 16, "differ"),
            ("3", None, None, 16, "facet_only"),
            ("4", 4, None, None, "title_only"),
            ("5", None, None, None, "neither"),
        ],
    )


def test_lexicon_gaps_rank_by_item_count_then_word(run):
    cards = make_offers({"name": "Zed zed for i7 x-ray"}, {"name": "ZED élan Elan"})
    result_df = run("lexicon_gaps", cards, lexicon=[{"word": "for", "tag": "ADP"}])
    assert_same_rows(
        result_df, [("zed", 2, 3, 1), ("elan", 1, 1, 2), ("élan", 1, 1, 3)]
    )


def test_out_of_vocabulary_tokens_are_tagged_by_character_pattern(run):
    result_df = run(
        "tag_tokens",
        make_offers({"name": 'FOR 15.6" i7-8U bag'}),
        lexicon=[{"word": "for", "tag": "ADP"}],
    )
    expected = [
        (0, "FOR", "ADP"),
        (1, "15.6", "NUM"),
        (2, '"', "PUNCT"),
        (3, "i7-8U", "PROPN"),
        (4, "bag", "NOUN"),
    ]
    assert_same_rows(result_df.drop("item_no"), expected)


def test_invalid_options_are_listed_in_order(run):
    crawls = [
        {"crawl_id": 1, "ram": [], "sheet_name": ""},
        {"crawl_id": 2, "lang": "en-en", "ram": [8, None], "price_order": ""},
    ]
    result_df = run("validate_run_options", crawls=crawls).select(
        "crawl_id", "lang", "sheet_name", "errors"
    )
    assert_same_rows(
        result_df,
        [
            (1, "en-EN", "Laptops", []),
            (2, "en-en", "Laptops", ["lang", "ram", "price_order"]),
        ],
    )


def test_first_entity_returns_leftmost_match_even_if_annotation_differs(run):
    annotation = {"label": "price", "first_char": 22, "n_chars": 2}
    card = {"card_id": 1, "text": "Newish, was $9.99 now $5", "entities": [annotation]}
    expected = [
        (1, "price", "$9.99", False),
        (1, "shipping cost", None, True),
        (1, "condition", "New", False),
    ]
    assert_same_rows(run("first_entity", tagged_cards=[card]), expected)


def test_shipping_parsing_differs_by_class_and_by_text(run):
    texts = [
        "+$18.00",
        "+$18.00 shipping",
        "Free local pickup",
        "$2.00 off, +$3.00 shipping",
        None,
    ]
    assert_same_rows(
        run(
            "clean_shipping", make_offers(*({"shipping_cost": text} for text in texts))
        ).drop("crawl_id", "page_no"),
        [
            (1, "No shipping info", 18, None),
            (2, "18.00", None, 18),
            (3, "Local", 0, None),
            (4, "2.00", None, 2),
            (5, None, None, None),
        ],
    )
