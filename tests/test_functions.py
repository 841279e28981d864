from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, struct

from cardmill.functions import listing, money, text, times
from cardmill.functions.entities import ENTITY_PATTERNS, earliest_match

CASES = {
    money.price_tokens: {
        "$337.99": "$337.99",
        "$131.59 to $345.59": "$131.59, $345.59",
        "$1,299.99": "$1",
        "$5.5": "$5",
        "C $20.00": "$20.00",
        "125\xa0000 тенге": "125\xa0000 тенге",
        "125 500 тенге": "N/A",
        "1 125 000 тенге": "125 000 тенге",
        "$250 or 125 000 тенге": "$250",
        "See price": "N/A",
        None: None,
    },
    money.shipping_class: {
        "Free shipping": "Free",
        "+$20.00 shipping": "20.00",
        "+$5.00 shipping or Free local pickup": "Local",
        "Was $9.99 +$4.00 shipping": "9.99",
        "$20.00 shipping": "No shipping info",
        "+$1,020.00 shipping": "No shipping info",
        "Free International Shipping": "No shipping info",
        None: None,
    },
    money.dollar_price: {
        "$1,299.99": Decimal("1299.99"),
        "$ 1 299\xa0": Decimal("1299"),
        "$100, $200": Decimal("100200"),
        "-1.005": Decimal("-1.01"),
        "1E3": Decimal("1000"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        **dict.fromkeys(["1e-10000", "0e10000", "-.5E-999999999999"], Decimal("0.00")),
        **dict.fromkeys(
            [
                "9999999999999999.995",
                "1e999999999",
                "$131.59, $345.59",
                "125 000 тенге",
                "N/A",
            ]
        ),
        **dict.fromkeys(["NaN", "inf", "1_000", "1d", "٣", ".", "", None]),
    },
    money.shipping_number: {
        "Free": 0,
        "БЕСПЛАТНАЯ доставка": 0,
        "+$1,020.00 ": Decimal("1020"),
        **dict.fromkeys(["+$20.00 shipping", "Local", "1 020.00", None]),
    },
    money.shipping_charge: {
        "Free shipping or Free local pickup": 0,
        " +$4.50 shipping estimate": Decimal("4.5"),
        **dict.fromkeys(
            ["+$5.00 shipping or Free local pickup", "free shipping", "+$18.00", None]
        ),
    },
    money.currency_amount: {
        "$1,299.999to$2,000": {"currency": "USD", "amount": 1299.999},
        "1125500тенге": {"currency": "KZT", "amount": 1125500},
        "EUR1.299,50": {"currency": "EUR", "amount": 1299.5},
        **dict.fromkeys(["EUR12,5", "C$20.00", "$5/ea", None]),
    },
    text.decimal_numbers: {
        "15.6 in, $1,299.99, 16 GB": ["15.6", "299.99"],
        "10.0.0.1": ["10.0", "0.1"],
        "16 GB": [],
        None: None,
    },
    text.strip: {"\t\xa0 a  b\x85\n": "a  b", " ": "", None: None},
    text.squeeze: {"1\xa0125 500\nтенге": "1125500тенге"},
    text.fold: {"  A\t\xa0Б c ": "a б c"},
    text.terms: {" B\xa0a b ": ["b", "a"], None: []},
    text.tokens: {
        'i7-1165G7 15.6"..🔥': ["i7-1165G7", "15.6", '"', ".", ".", "🔥"],
        None: None,
    },
    text.words: {"USB-C, Ноутбук!": ["usb-c", "ноутбук"], "!": [], None: []},
    times.seconds_left: {
        "1d 2h 3m 4s": 93784,
        "4s4s": 8,
        "1000000000s": 10**9,
        "1000000001s": None,
        "2 d 3H": None,
        None: None,
    },
    times.known_zone: {
        "Asia/Aqtobe": "Asia/Aqtobe",
        **dict.fromkeys(["PST", "+02:00", "Factory", "", None]),
    },
    listing.item_number: {"/itm/x/itm/007?a=/itm/1": "007", "/itm/": None, None: None},
    listing.title_ssd_gb: {"12345GB SSD 2 tb ssd 1GB SSD": 2000, "1  GB SSD": None},
}


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(pa.table({"value": list(values)}), f"value {data_type}")
    return df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_edge_cases(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases), strict=True)) == cases


def test_loose_shipping_amounts(spark):
    shipping_texts = [
        ["+$5.00", "Free returns"],
        ["Бесплатная доставка"],
        ["+$20.00 shipping", "ask"],
        ["Est. $5.00"],
        ["free"],
        [],
        None,
    ]
    amounts = evaluate(
        spark, money.loose_shipping_amounts, shipping_texts, "array<string>"
    )
    assert amounts == [["0.0"], ["0.0"], ["20.00"], ["."], [], None, None]


def test_price_patterns_are_tried_in_the_given_order(spark):
    actual = evaluate(
        spark,
        lambda price: money.price_tokens(price, [r"£\d+", money.DOLLAR_PATTERN]),
        ["$5 or £4", "$5"],
    )
    assert actual == ["£4", "$5"]


def test_earliest_match_uses_position_not_pattern_order(spark):
    actual = evaluate(
        spark,
        lambda card: earliest_match(card, ENTITY_PATTERNS["price"]),
        ["9 000 тенге, $20", "none"],
    )
    assert actual == ["9 000 тенге", None]


def test_literal_pattern_escapes_regex_metacharacters(spark):
    pattern = text.literal_pattern(["a", "a.\\E("])
    assert evaluate(
        spark, lambda value: text.all_matches(value, pattern), ["ab a.\\E("]
    ) == [["a", "a.\\E("]]


def test_phrases_returns_overlapping_bigrams(spark):
    actual = evaluate(
        spark,
        lambda title: text.phrases(text.normalize_text(title)),
        ["A, b c", "a", None],
    )
    assert actual == [["a b", "b c"], [], []]


def test_time_arithmetic_ignores_session_time_zone_dst_gap(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 7)

    def build_time_struct(timestamp):
        timestamp = timestamp.cast("timestamp_ntz")
        return struct(
            times.epoch_micros(timestamp),
            times.add_seconds(timestamp, lit(3600)),
            times.floor_time(timestamp, timedelta(hours=2)),
            times.week_start(timestamp),
        )

    micros, shifted, floored, week_start = evaluate(
        spark, build_time_struct, [dst_gap_time.isoformat()]
    )[0].values()
    assert datetime(1970, 1, 1) + timedelta(microseconds=micros) == dst_gap_time
    assert (shifted, floored, week_start) == (
        dst_gap_time + timedelta(hours=1),
        datetime(2024, 3, 10, 2),
        date(2024, 3, 4),
    )
