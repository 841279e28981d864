"""Small synthetic input tables with ties, nulls, duplicates, hot keys and malformed values."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from html import escape
from random import Random

from cardmill.options import SORT_ORDERS

# Daylight saving time starts on the second day in the test session's time zone.
START = datetime(2024, 3, 9)

NAMES = [
    None,
    "",
    " \xa0",
    "!!!",
    "for the",
    "Varnix Delleaf R445 Laptop 16GB RAM 512GB SSD",
    "VARNIX  Delleaf\xa0R445 laptop 16GB RAM 512GB SSD ",
    "Varnix Delleaf R445 Laptop 16GB RAM 512GB SSD with charger",
    '\n\tOkrith B887 15.6" i7-1165G7 laptop 1 tb ssd, 32 Gb Ram 100% (new) a_b',
    "🔥 Ноутбук ДЛЯ работы 12345GB RAM 8gb ram ½ ٣.٥ weiß & ★",
    "écran 1.2.3 v1..2 -x- <b>\x85SSD\x0bLaptop",
    "laptop ssd " + "a-" * 3000 + "z",
]
PRICES = [
    *[
        "$100.00",
        "$100.00",
        "$90.00",
        "$70.00",
        "$69.99",
        "$100.01",
        "$250",
        "$1,299.99",
    ]
    * 3,
    *[
        None,
        "",
        "$",
        "N/A",
        "NaN",
        "inf",
        "1_000",
        "1d",
        "$0",
        "-$5",
        "+1e2",
        "1e30",
        ".5",
        "5.",
        "$1.005",
        " $ 1 299\n",
    ],
    *[
        "$100\xa0",
        "$1\xa0000",
        "$٣٠",
        "$140.25 to $310.75",
        "$100, $200",
        "C $20.00",
        "$5.5",
        "$99999999999999999",
    ],
    *[
        "125 000 тенге",
        "1 140\xa0000 тенге",
        "140 500 тенге",
        "$250 or 125 000 тенге",
        "EUR 1.234,56",
        "EUR 12,5",
    ],
]
SHIPPING = [
    *["Free shipping", "+$10.00 shipping", "+$30.00 shipping"] * 4,
    *[
        None,
        "",
        "Free local pickup",
        "+$5.00 shipping or Free local pickup",
        "Was $9.99 +$4.00 shipping",
        "+$18.00",
    ],
    *[
        "+$1,020.00 shipping",
        "1 020.00",
        "БЕСПЛАТНАЯ доставка",
        "Бесплатная",
        "free",
        "Est. $5.00",
        "+$٣.٠٠ shipping",
    ],
]
CONDITIONS = [
    "New",
    "New",
    "Used",
    "Used",
    "Open box",
    "Very Good - Refurbished",
    "used",
    " Used",
    "N/A",
    "ALL",
    "",
    None,
]
COUNTDOWNS = [
    *[None] * 8,
    "2d 4h left",
    "1d",
    "24h 1s",
    "5s 1m",
    "1д 17ч",
    "",
    "0s",
    "1000000001s",
    "9" * 30 + "d",
    "3H",
]
SELLERS = ["big_shop", "big_shop", "big_shop", "Big_Shop", " ann", "bob", "", None]
RAM = ["8 GB", "16 GB", "16 GB", "32 GB", "16GB", " 8 gb\xa0", "2 GB", None]
SCREENS = ["14-14.9 in", "14-14.9 in", "15-15.9 in", "12-12.9 in", None]
CPUS = [
    "AMD Ryzen 5",
    "AMD Ryzen 5",
    "Intel Core i9 11th Gen.",
    "Intel Core i9 11th Gen",
    None,
]
QUERIES = [
    None,
    "",
    " ",
    "laptop",
    "LAPTOP\xa0ssd",
    "ssd laptop laptop",
    "100%",
    "a_b",
    "(new",
    "%",
    "leaf r4",
    "zzz",
    "для",
]
SHEETS = [
    None,
    "",
    "Deals",
    "deals",
    "Q2/stock",
    "50% off",
    "Ноутбуки",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
]
LAPTOPS = ["Computers & tablets", "PC Laptops & Netbooks"]
PATHS = [
    *[LAPTOPS] * 6,
    ["Other", "PC Laptops & Netbooks", None],
    ["Other", None],
    ["Other > "],
    [],
    None,
]
CELLS = [
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    " padded ",
    "=1+1",
    "1.50",
    "",
    "N/A",
    "#é🔥",
    None,
]
LINES = [
    *[
        None,
        "",
        " ",
        "a,b,c,d,e,f,g",
        "a,b,c,d,e,f,g",
        ",,,,,,",
        '"a ""b""","x,y","l1\nl2",\\,"",N/A, g ',
        "a,b,c",
    ],
    *[
        "Name,Price,3,4,5,6,7",
        '"Name","Price",,,,,',
        "Name,Price",
        "name,price,,,,,",
        "a,b,c,d,e,f,g,",
        'a,b"c,d,e,f,g,h',
    ],
    *[
        '"a,b,c,d,e,f,g',
        '"a"x,b,c,d,e,f,g',
        "a,b,c,d,e,f,g\n",
        '"' + 'x""' * 5000 + '",,,,,,',
    ],
]
VISIBILITY_ATTRIBUTES = [
    *[""] * 12,
    " hidden",
    ' style="color:red; DISPLAY : none"',
    " STYLE='visibility:hidden'",
    ' data-hidden="1"',
]
WELL_FORMED_CARD = (
    "<li class=s-item><p class=s-item__subtitle><b class=SECONDARY_INFO>New</b></p>"
    "<p class=s-item__price>{price}</p><p class=s-item__shipping>+$10.00 shipping</p></li>"
)
WEB_PAGES = [
    None,
    "",
    "plain 1 < 2 &amp;amp; &nbsp;",
    "<script>x</script><p>a &amp; b</p><!-- c --><p>d",
    '<!-- <html lang="fr"> --><HTML LANG=EN-gb><article><H1 class=a>One<b>two</article><table hidden><tr><td>1.5',
    '<html lang="&#101;n"><nav><ul><li><ul><li><a hidden href="/x?a=1&amp;b">x</a></ul><li><a>y</nav>'
    '<div class="ad x"> z ',
    '<html lang=""><style>h1{}</style></h1><article><article><h1 title="a > b">in</h1></article></article>'
    "<div class=AD>",
]


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    card_texts = _generate_card_texts(rng)
    page_only_cards = [
        {
            "crawl_id": 1,
            "page_no": page_no,
            "pos": pos,
            "saved_at": START,
        }
        for page_no in range(5, 61)
        for pos in range(9)
    ]
    return {
        "crawls": [_generate_crawl(rng, crawl_id) for crawl_id in range(1, 36)],
        "listing_pages": _generate_fetches(rng),
        "listing_texts": card_texts
        + rng.choices(card_texts, k=60)
        + card_texts[:1] * 200,
        "listing_attrs": [
            row
            for card in card_texts + page_only_cards
            for row in [_attributes(rng, card)] * rng.choice([0, 1, 1, 1, 2])
        ],
        "listings_raw": [
            row
            for card in card_texts[::6]
            for row in [_generate_raw_record(rng, card)] * rng.choice([1, 1, 3])
        ],
        "sheet_lines": [
            {
                "line_id": n * 7,
                "dataset_id": rng.choice(["a", "A", ""]),
                "sheet_name": rng.choice(SHEETS[1:4]),
                "line": line,
            }
            for n, line in enumerate(LINES * 8)
        ],
        "tagged_cards": [_generate_tagged_card(rng, card_id) for card_id in range(60)],
        "lexicon": [
            {"word": word, "tag": tag}
            for word, tag in {
                "for": "ADP",
                "the": "DET",
                "для": "ADP",
                "&": "CCONJ",
                "★": "NOUN",
                "new": "ADJ",
            }.items()
        ],
        "exchange_rates": [
            {
                "rate_date": date(2024, 3, day),
                "currency": currency,
                "per_usd": rate and Decimal(rate),
            }
            for currency, rates in {
                "KZT": {11: "450.5", 12: None, 15: "0", 18: "440"},
                "EUR": {1: "0.9"},
            }.items()
            for day, rate in rates.items()
        ],
        "pages": [
            {"page_id": n, "url": f"/{n}", "html": html}
            for n, html in enumerate(WEB_PAGES)
        ],
        "documents": [
            {"doc_id": n, "text": text}
            for n, text in enumerate([*NAMES, "10.0.0.1 $1,299.99"])
        ],
    }


def _generate_crawl(rng: Random, crawl_id: int) -> dict:
    def default_or_random(default, *alternatives):
        return (
            default if crawl_id == 1 or rng.random() < 0.6 else rng.choice(alternatives)
        )

    return {
        "crawl_id": crawl_id,
        "account_id": default_or_random(1, 2, 3, 4, 5),
        "started_at": START + timedelta(days=rng.randrange(8)),
        "search_query": (
            default_or_random(None, *QUERIES)
            if crawl_id > len(QUERIES)
            else QUERIES[crawl_id - 1]
        ),
        "lang": default_or_random(None, "ru-RU", "en-en", "", "-US"),
        "country": default_or_random(None, "United States", "Kazakhstan", ""),
        "time_zone": default_or_random(
            None,
            "Europe/Berlin",
            "Asia/Aqtobe",
            "Nowhere/Town",
            "+02:00",
            "",
            "us/eastern",
        ),
        "category": default_or_random(None, "Other", ""),
        "ram": default_or_random([], None, [16, 16], [8, None], [2]),
        "screen_size": default_or_random([], None, ["14-14.9 in", None]),
        "cpu": default_or_random([], None, ["AMD Ryzen 5"]),
        "condition": default_or_random([], None, ["used", "New"]),
        "price_order": [*SORT_ORDERS, None, "newly listed"][crawl_id % 8],
        "page_limit": default_or_random(None, 0, -1, 1, 2, 3),
        "new_table": default_or_random(False, None, None, True),
        "dataset_id": default_or_random("given/1", "", None, "Given/1"),
        "sheet_name": rng.choice(SHEETS),
    }


def _generate_link(rng: Random) -> str | None:
    item_id = rng.choice([7, rng.randrange(40), rng.randrange(900)])
    return rng.choice(
        [
            *[f"https://shop.example/itm/{item_id}?a=1&b=2"] * 8,
            f"/itm/x/itm/0{item_id}/itm/9",
            "/ads",
            None,
        ]
    )


def _generate_card_texts(rng: Random) -> list[dict]:
    keys = {
        (rng.choice([1, rng.randrange(1, 40)]), rng.randrange(1, 5), rng.randrange(120))
        for _ in range(1500)
    }
    rows = []
    for crawl_id, page_no, pos in sorted(keys):
        seen_at = START + timedelta(
            days=rng.randrange(24), hours=rng.choice([0, 0, 2.5, 6, 23.999])
        )
        rows.append(
            {
                "crawl_id": crawl_id,
                "page_no": page_no,
                "pos": pos,
                "seen_at": seen_at,
                "saved_at": seen_at
                + timedelta(hours=rng.choice([0, 0, 1, 24, 24.001, 240])),
                "name": rng.choice(NAMES[:-1] if pos else NAMES),
                "price": rng.choice(PRICES),
                "shipping_cost": rng.choice(SHIPPING),
                "condition": rng.choice(CONDITIONS),
                "url": _generate_link(rng),
                "time_left": rng.choice(COUNTDOWNS),
                "seller_name": rng.choice(SELLERS),
            }
        )
    return rows


def _get_card_key(card: dict) -> dict:
    return {column: card[column] for column in ("crawl_id", "page_no", "pos")}


def _attributes(rng: Random, card: dict) -> dict:
    return {
        **_get_card_key(card),
        "ram": rng.choice(RAM),
        "screen_size": rng.choice(SCREENS),
        "cpu": rng.choice(CPUS),
        "listed_at": rng.choice([None, START, datetime(1969, 1, 1), card["saved_at"]]),
        "saved_at": card["saved_at"]
        + timedelta(hours=rng.choice([0, 1, -1, 1.001, -200])),
    }


def _generate_raw_record(rng: Random, card: dict) -> dict:
    array_fields = {
        field: rng.choice([None, [], rng.choices(CELLS, k=1), rng.choices(CELLS, k=2)])
        for field in (
            "name",
            "price",
            "shipping_cost",
            "condition",
            "time_left",
            "seller_name",
        )
    }
    return {**_get_card_key(card), **array_fields, "url": rng.choice(CELLS)}


def _generate_tagged_card(rng: Random, card_id: int) -> dict:
    text = " ".join(
        filter(None, map(rng.choice, (NAMES[:-1], CONDITIONS, PRICES, SHIPPING)))
    )
    entity_spans = [
        {
            "label": label,
            "first_char": rng.choice(
                [text.find(mention), text.find(mention), 999, None]
            ),
            "n_chars": len(mention),
        }
        for label, mention in [
            ("price", "$100.00"),
            ("condition", "New"),
            ("condition", "Used"),
            (None, "Free"),
        ]
    ]
    entities = rng.choice([entity_spans, entity_spans, [None, *entity_spans], [], None])
    return {
        "card_id": card_id,
        "text": text if card_id else None,
        "entities": entities,
        "held_out": card_id % 5 == 0,
    }


def _generate_card_markup(rng: Random) -> str:
    def generate_spans(classes: list[str], values: list) -> str:
        sampled_values = rng.choices(values, k=rng.choice([0, 1, 1, 1, 1, 1, 2]))
        return "".join(
            f'<span class="x {rng.choice(classes)}"{rng.choice(VISIBILITY_ATTRIBUTES)}><!--c-->{escape(value or "")}<b></span>'
            for value in sampled_values
        )

    if rng.random() < 0.3:
        return WELL_FORMED_CARD.format(price=rng.choice(PRICES[:8]))
    link = _generate_link(rng)
    href = f' href="{escape(link)}"' if link else ""
    return "".join(
        [
            rng.choice(
                [
                    '<li class="s-item">',
                    "<LI data-v='1.5' CLASS=s-item>",
                    f'<li class="s-item"{rng.choice(VISIBILITY_ATTRIBUTES)}>',
                ]
            ),
            rng.choice(
                [
                    "",
                    *[
                        f'<a class="s-item__link"{href}{rng.choice(VISIBILITY_ATTRIBUTES)}><img hidden src=a></a>'
                    ]
                    * 6,
                ]
            ),
            generate_spans(["s-item__title"], NAMES[:-1]),
            rng.choice(
                [
                    "",
                    "<ul><li>Rated 4.8<li>New</ul>",
                    '<script>f("$7.77</li>")</script>',
                    "</em><br>",
                ]
            ),
            f'<div class="{rng.choice(["s-item__subtitle"] * 4 + ["s-item__grade"])}">',
            generate_spans(["SECONDARY_INFO"], CONDITIONS),
            "</div>",
            generate_spans(["s-item__price"] * 4 + ["s-item__amount"], PRICES),
            generate_spans(["s-item__shipping"] * 4 + ["s-item__delivery"], SHIPPING),
            generate_spans(["s-item__time-left"], COUNTDOWNS),
            generate_spans(["s-item__seller", "S-ITEM__SELLER"], SELLERS),
            rng.choice(["</li>", ""]),
        ]
    )


def _generate_fetches(rng: Random) -> list[dict]:
    page_keys = [(1, page_no) for page_no in range(1, 61)]
    page_keys += [
        (crawl_id, page_no)
        for crawl_id in range(2, 40)
        for page_no in (1, 2, 3)
        if rng.random() < 0.9
    ]
    page_keys += [
        (2, 0),
        (3, -1),
        (4, 2**31 - 1),
        (35, 9),
        *rng.choices(page_keys, k=40),
    ]
    rows = []
    for page_id, (crawl_id, page_no) in enumerate(
        rng.sample(page_keys, len(page_keys))
    ):
        force_valid_pagination = crawl_id == 1 and page_no < 50
        next_page_no = page_no + rng.choice(
            [1, 1, 1, 1, 2] if force_valid_pagination else [1, 1, 1, 1, 2, 0, -1]
        )
        visibility_attr = (
            "" if force_valid_pagination else rng.choice(VISIBILITY_ATTRIBUTES)
        )
        next_link = f'<a class="pagination__next" href="/s?q&amp;p={next_page_no}"{visibility_attr}>Next</a>'
        cards = "".join(_generate_card_markup(rng) for _ in range(rng.randrange(10)))
        root_tag = rng.choice(
            [
                *['<html lang="en-US">'] * 4,
                "<HTML data-lang=fr LANG='RU'>",
                "<html>",
                '<html lang="">',
            ]
        )
        html = f'{root_tag}<ul>{cards}<li class="s-item__title">no card</ul>'
        fetched_at = START + timedelta(
            days=rng.choice([0, 0, 1, 7, 9]),
            seconds=rng.choice([0, 0, 1.999, 4, 6, 60, 64]),
        )
        rows.append(
            {
                "page_id": page_id,
                "crawl_id": crawl_id,
                "page_no": page_no,
                "fetched_at": fetched_at,
                "saved_at": fetched_at + timedelta(days=rng.choice([0, 0, 12])),
                "url": f"/s?q&p={page_no if force_valid_pagination or rng.random() < 0.9 else 2}",
                "ship_to": rng.choice([*["United States"] * 5, "Kazakhstan", None]),
                "category_path": rng.choice(PATHS),
                "html": (
                    html + next_link
                    if force_valid_pagination
                    else rng.choice(
                        [*[html + next_link] * 9, html, html, None, "", " \xa0\r\n"]
                    )
                ),
            }
        )
    return rows
