"""Test each HTML-reading job against a brute-force reference implementation of the same name."""

from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import product
from statistics import fmean

import pytest
import regex

from cardmill.options import CONDITIONS, DEFAULTS, LANGUAGES, RAM_SIZES, SORT_ORDERS
from tests import brute_force as plain
from tests.brute_force import (
    SELECTORS,
    flatten_cards,
    load_pages_by_crawl,
    fetches,
    get_latest_fetches,
    get_reachable_pages,
    runs,
    strip,
)
from tests.support import START, assert_same_rows, group_rows, table_rows

EXPECTED = {}
FIELD_PATTERNS = {
    "price": r"\$\d+(?:\.\d\d)?|\d+\s+000\s+тенге",
    "shipping_cost": r"Free shipping|\+\$\d+\.\d\d shipping|Free local pickup",
    "condition": "|".join(CONDITIONS),
}


def expected(rows):
    EXPECTED[rows.__name__] = rows
    return rows


def shown(card):
    return [card.shown(field) for field in SELECTORS]


def parse_typed_fields(card):
    name, price, shipping, *other_fields = shown(card)
    return [
        name,
        plain.parse_dollar_price(price),
        plain.parse_shipping_charge(shipping),
        *other_fields,
    ]


def to_sheet_cells(card):
    record = dict(zip(SELECTORS, card.record(), strict=True))
    return [
        value if field == "url" else "N/A" if value is None else ", ".join(value)
        for field, value in record.items()
    ]


def sort_value(sort_order, card, listed_at):
    _, price, shipping, _, _, time_left, _ = parse_typed_fields(card)
    if sort_order == "Newly listed":
        return listed_at and (START - listed_at).total_seconds()
    if sort_order == "Ending soonest":
        unit_seconds = {"d": 86_400, "h": 3_600, "m": 60, "s": 1}
        parts = [
            int(number) * unit_seconds[unit]
            for number, unit in regex.findall("([0-9]+)([dhms])", time_left or "")
        ]
        return sum(parts) if parts and sum(parts) <= 10**9 else None
    amounts = [price, shipping] if "Shipping" in sort_order else [price]
    return (
        None
        if None in amounts
        else sum(amounts) * (-1 if "highest" in sort_order else 1)
    )


@expected
def scrape_to_sheet(data_dir):
    pages_by_crawl = load_pages_by_crawl(data_dir)
    for crawl_id, run in runs(data_dir).items():
        for page, pos, card in flatten_cards(
            get_reachable_pages(pages_by_crawl.get(crawl_id, {}), run["page_limit"])
        ):
            yield run[
                "sheet_name"
            ] or "Laptops", crawl_id, page.page_no, pos, *to_sheet_cells(card)


@expected
def save_search(data_dir):
    pages_by_crawl = load_pages_by_crawl(data_dir)
    row_counts = Counter()
    for raw_run in sorted(
        runs(data_dir).values(), key=lambda run: (run["started_at"], run["crawl_id"])
    ):
        run = vars(DEFAULTS) | {
            option: value for option, value in raw_run.items() if value is not None
        }
        if (
            run["lang"] not in LANGUAGES
            or {*run["ram"]} - {*RAM_SIZES}
            or run["price_order"] not in SORT_ORDERS
        ):
            continue
        sheet, terms, matches = (
            run["sheet_name"] or "Laptops",
            plain.normalize_text(raw_run["search_query"]).split(),
            [],
        )
        run["ram"] = [f"{size} GB" for size in run["ram"]]
        for page, pos, card in flatten_cards(
            get_reachable_pages(
                pages_by_crawl.get(run["crawl_id"], {}), run["page_limit"]
            )
        ):
            attrs = plain.attributes(data_dir).get(
                (page.crawl_id, page.page_no, pos), {}
            )
            attrs = attrs | {"condition": card.shown("condition")}
            if (
                (page.ship_to, page.language) == (run["country"], run["lang"][:2])
                and run["category"] in (page.category_path or [])
                and all(term in (card.shown("name") or "").lower() for term in terms)
                and all(
                    not run[facet] or attrs.get(facet) in {*run[facet]} - {None}
                    for facet in DEFAULTS.facets
                )
            ):
                value = sort_value(run["price_order"], card, attrs.get("listed_at"))
                matches.append(
                    (
                        value is None,
                        value or 0,
                        page.page_no,
                        pos,
                        *to_sheet_cells(card),
                    )
                )
        for _, _, *row in sorted(matches):
            row_counts[sheet] += 1
            yield sheet, row_counts[sheet], run["crawl_id"], *row


@expected
def save_extra_fields(data_dir):
    def format_cell(matches):
        return (
            ", ".join(strip(match.text()) for match in matches if match.visible)
            if matches
            else "N/A"
        )

    cards = flatten_cards(get_latest_fetches(fetches(data_dir)))
    for row_no, (append_no, (page, pos, card)) in enumerate(product((1, 2), cards), 1):
        extra_cells = [
            format_cell(card.select(selector))
            for selector in (".s-item__price-old", "ul.perks li", "span.tag")
        ]
        saved_cells = extra_cells if append_no == 2 else [None] * 3
        yield row_no, append_no, page.crawl_id, page.page_no, pos, *to_sheet_cells(
            card
        ), *saved_cells


@expected
def scrape_to_clean_table(data_dir):
    lexicon = {row["word"]: row["tag"] for row in table_rows(data_dir, "lexicon")}
    for page, pos, card in flatten_cards(get_latest_fetches(fetches(data_dir))):
        name, *other_fields = parse_typed_fields(card)
        yield page.crawl_id, page.page_no, pos, page.page_id, plain.clean_name(
            name, lexicon
        ), *other_fields


@expected
def scrape_with_fallback(data_dir):
    for page, pos, card in flatten_cards(fetches(data_dir)):
        for field, pattern in FIELD_PATTERNS.items():
            if card.select(SELECTORS[field]):
                yield page.page_id, pos, field, card.shown(field), "selector"
            elif match := regex.search(pattern, card.prose()):
                yield page.page_id, pos, field, match[0], "fallback"
            else:
                yield page.page_id, pos, field, "N/A", "none"


@expected
def fallback_extract(data_dir):
    for page, pos, card in flatten_cards(fetches(data_dir)):
        if not card.select(SELECTORS["price"]):
            yield page.page_id, pos, [
                *regex.findall(FIELD_PATTERNS["price"], card.prose()),
                "N/A",
            ][0], card.prose()


@expected
def default_search_cheapest(data_dir):
    matches = []
    for page, pos, card in flatten_cards(
        page
        for pages in load_pages_by_crawl(data_dir).values()
        for page in get_reachable_pages(pages)
    ):
        name, price, shipping, condition, url, *_ = parse_typed_fields(card)
        key = page.crawl_id, page.page_no, pos
        attrs = plain.attributes(data_dir).get(key, {}) | {"condition": condition}
        if (
            (page.ship_to, page.language) == ("United States", "en")
            and "PC Laptops & Netbooks" in (page.category_path or [])
            and all(
                attrs.get(facet) in selected_values
                for facet, selected_values in DEFAULTS.facets.items()
            )
            and None not in (price, shipping)
        ):
            matches.append((*key, name, url, price, shipping, price + shipping))
    matches.sort(key=lambda row: (row[-1], row[:3]))
    return [(rank, *row) for rank, row in enumerate(matches[:20], start=1)]


@expected
def scan_pages(data_dir):
    for page in fetches(data_dir):
        sizes = (
            (None, None)
            if page.html is None
            else (len(page.html.encode()), len(page.html))
        )
        yield page.page_id, page.crawl_id, page.page_no, *sizes, page.language, len(
            page.cards
        ), page.has_next, None


@expected
def scan_page_files(data_dir):
    return [(row[0], *row[3:8]) for row in scan_pages(data_dir) if row[3]]


@expected
def follow_pagination(data_dir):
    for crawl_id, pages in load_pages_by_crawl(data_dir).items():
        for page in get_reachable_pages(
            pages, runs(data_dir).get(crawl_id, {}).get("page_limit")
        ):
            yield crawl_id, page.page_no, page.page_id, page.has_next


@expected
def follow_next_links(data_dir):
    for crawl_id, pages in load_pages_by_crawl(data_dir).items():
        visited, next_page = [], pages.get(1)
        while next_page and next_page not in visited:
            visited.append(next_page)
            next_page = next(
                (page for page in pages.values() if page.url == visited[-1].next_url),
                None,
            )
        for hop, page in enumerate(visited):
            yield crawl_id, hop, page.page_no, page.page_id, page is visited[
                -1
            ] and next_page is not None


@expected
def filter_language(data_dir):
    return [
        (page.page_id, page.url, "en")
        for page in fetches(data_dir, "pages")
        if page.language == "en"
    ]


@expected
def filter_pages_by_run(data_dir):
    for page in fetches(data_dir):
        if run := runs(data_dir).get(page.crawl_id):
            lang, country, category = (
                getattr(DEFAULTS, option) if run[option] is None else run[option]
                for option in (
                    "lang",
                    "country",
                    "category",
                )
            )
            if (page.language, page.ship_to) == (
                lang.lower().split("-")[0],
                country,
            ) and category in (page.category_path or []):
                yield page.page_id, page.crawl_id, page.page_no, page.language, page.ship_to


@expected
def explode_listings(data_dir):
    return [
        (page.page_id, page.crawl_id, page.page_no, pos, card.prose())
        for page, pos, card in flatten_cards(fetches(data_dir))
    ]


@expected
def listing_records(data_dir):
    return [
        (page.page_id, pos, *card.record())
        for page, pos, card in flatten_cards(fetches(data_dir))
    ]


@expected
def select_text(data_dir):
    return [row[:3] for row in listing_records(data_dir)]


@expected
def select_href(data_dir):
    return [(*row[:2], row[6]) for row in listing_records(data_dir)]


@expected
def visible_texts(data_dir):
    for page, pos, card in flatten_cards(fetches(data_dir)):
        n_hidden = sum(not match.visible for match in card.select(SELECTORS["price"]))
        yield page.page_id, pos, card.texts(SELECTORS["price"]), n_hidden


@expected
def shipping_amounts(data_dir):
    for page, pos, card in flatten_cards(fetches(data_dir)):
        texts = card.texts(SELECTORS["shipping_cost"]) or []
        amounts = [
            amount for text in texts for amount in regex.findall(r"[\d.]+", text)[:1]
        ]
        yield page.page_id, pos, (
            ["0.0"]
            if regex.search("Free|Бесплатная", "|".join(texts))
            else amounts if texts else None
        )


@expected
def select_custom_fields(data_dir):
    selectors = {
        "heading": "article h1",
        "menu": "nav li a",
        "advert": "div.ad",
        "price": ".s-item__price",
    }
    for page in fetches(data_dir, "pages"):
        for field, selector in selectors.items():
            matches = page.root.select(selector)
            texts = page.root.texts(selector)
            href = matches[0].attributes.get("href") if matches else None
            yield page.page_id, field, len(matches), texts and list(
                map(strip, texts)
            ), href


@expected
def html_to_text(data_dir):
    for table in ("listing_pages", "pages"):
        for page in fetches(data_dir, table):
            yield table, page.page_id, page.html and page.root.prose()


@expected
def element_source(data_dir):
    for page in fetches(data_dir, "pages"):
        for tag in ("h1", "article", "table"):
            yield page.page_id, tag, next(
                (element.source for element in page.root.select(tag)), None
            )


@expected
def element_numbers(data_dir):
    for page in fetches(data_dir):
        yield page.page_id, regex.findall(
            r"\d+\.\d+",
            next((element.source for element in page.root.select("li")), ""),
        )


@expected
def concat_pages(data_dir):
    for crawl_id, pages in load_pages_by_crawl(data_dir).items():
        for row_no, (page, pos, card) in enumerate(
            flatten_cards(pages.values()), start=1
        ):
            yield crawl_id, row_no, page.page_no, pos, *shown(card)


@expected
def concat_sources(data_dir):
    fields = ("name", "condition", "url", "seller_name")
    rows = [
        ("pages", page.crawl_id, page.page_no, pos, *map(card.shown, fields))
        for page, pos, card in flatten_cards(get_latest_fetches(fetches(data_dir)))
    ]
    for row in table_rows(data_dir, "listing_texts"):
        rows.append(
            (
                "texts",
                *plain.card_key(row),
                *(
                    row[field] if field == "url" else strip(row[field])
                    for field in fields
                ),
            )
        )
    for row in table_rows(data_dir, "listings_raw"):
        values_by_field = row | {"url": [] if row["url"] == "N/A" else [row["url"]]}
        rows.append(
            (
                "raw",
                *plain.card_key(row),
                *((values_by_field[field] or [None])[0] for field in fields),
            )
        )
    for key, group in group_rows(rows, lambda row: row[:2]).items():
        for row_no, row in enumerate(sorted(group, key=lambda row: row[2:4]), start=1):
            yield *key, row_no, *row[2:]


@expected
def crawl_stop_report(data_dir):
    for crawl_id, pages in load_pages_by_crawl(data_dir).items():
        if run := runs(data_dir).get(crawl_id):
            reachable_pages = get_reachable_pages(pages, run["page_limit"])
            if (
                run["page_limit"] is not None
                and len(reachable_pages) >= run["page_limit"]
            ):
                reason = "limit"
            elif not reachable_pages:
                reason = "no_first_page"
            else:
                reason = (
                    "timeout"
                    if reachable_pages[-1].has_next
                    else "end" if reachable_pages[-1].cards else "empty_page"
                )
            yield crawl_id, len(pages), len(reachable_pages), len(
                flatten_cards(reachable_pages)
            ), reason


@expected
def selector_health_daily(data_dir):
    cards_by_day = group_rows(
        flatten_cards(fetches(data_dir)), lambda entry: entry[0].fetched_at.date()
    )
    for field, selector in SELECTORS.items():
        texts_by_day = {
            day: [card.texts(selector) for _, _, card in cards]
            for day, cards in cards_by_day.items()
        }
        for day, day_texts in texts_by_day.items():
            baseline_texts = [
                texts
                for lag in range(1, 8)
                for texts in texts_by_day.get(day - timedelta(lag), [])
            ]
            miss_rate = Fraction(day_texts.count(None), len(day_texts))
            baseline_rate = (
                Fraction(baseline_texts.count(None), len(baseline_texts))
                if baseline_texts
                else None
            )
            alert = baseline_rate is not None and miss_rate - baseline_rate > Fraction(
                15, 100
            )
            yield day, field, len(day_texts), day_texts.count(None), day_texts.count(
                []
            ), miss_rate, baseline_rate, alert


@expected
def card_class_census(data_dir):
    card_elements = {
        (page, element)
        for page, _, card in flatten_cards(fetches(data_dir))
        for element in card.descendants()
    }
    occurrences = [
        (class_name, page, element)
        for page, element in card_elements
        for class_name in element.classes
    ]
    for class_name, group in group_rows(
        occurrences, lambda occurrence: occurrence[0]
    ).items():
        _, pages, elements = zip(*group, strict=True)
        n_with_dollars = sum(
            bool(regex.search(r"\$[0-9]", element.text())) for element in elements
        )
        fetch_times = [page.fetched_at for page in pages]
        yield class_name, len(elements), len(set(pages)), n_with_dollars, min(
            fetch_times
        ), max(fetch_times)


@expected
def category_price_rollup(data_dir):
    category_pages = [
        (depth, " > ".join(part or "" for part in page.category_path[:depth]), page)
        for page in get_latest_fetches(fetches(data_dir))
        for depth in range(1, len(page.category_path or []) + 1)
    ]
    for key, group in group_rows(category_pages, lambda entry: entry[:2]).items():
        cards = flatten_cards(page for _, _, page in group)
        prices = [
            price
            for _, _, card in cards
            if (price := plain.parse_dollar_price(card.shown("price"))) is not None
        ]
        yield *key, len(group), len(cards), len(prices), min(prices, default=None), (
            fmean(prices) if prices else None
        )


@expected
def resume_page_load(data_dir):
    for page in fetches(data_dir):
        status = (
            "loaded" if page.cards else "no_cards" if strip(page.html) else "unreadable"
        )
        yield page.page_id, status, len(page.cards), sum(
            card.shown("price") is not None for card in page.cards
        )


@expected
def replace_refetched_pages(data_dir):
    for page, pos, card in flatten_cards(
        get_latest_fetches(page for page in fetches(data_dir) if page.cards)
    ):
        yield page.crawl_id, page.page_no, pos, page.page_id, *map(
            card.shown, ("name", "price", "url")
        )


@expected
def backfill_new_selectors(data_dir):
    fallback_selectors = {
        "price": ".s-item__amount",
        "shipping_cost": ".s-item__delivery",
        "condition": ".s-item__grade .SECONDARY_INFO",
    }
    for page, pos, card in flatten_cards(fetches(data_dir)):
        old = {field: card.shown(field) for field in fallback_selectors}
        new = {
            field: (
                card.shown(field, fallback_selectors[field]) if value is None else value
            )
            for field, value in old.items()
        }
        yield page.page_id, pos, *new.values(), sum(
            old[field] != new[field] for field in fallback_selectors
        )


@expected
def stream_pages_to_listings(data_dir):
    return [
        (page.page_id, pos, page.crawl_id, page.fetched_at, *parse_typed_fields(card))
        for page, pos, card in flatten_cards(fetches(data_dir))
    ]


@expected
def stream_crawl_progress(data_dir):
    for crawl_id, pages in load_pages_by_crawl(data_dir).items():
        reachable_pages = get_reachable_pages(pages)
        n_fetches = sum(page.crawl_id == crawl_id for page in fetches(data_dir))
        yield crawl_id, n_fetches, len(pages), len(reachable_pages), bool(
            reachable_pages
        ) and not reachable_pages[-1].has_next


@pytest.mark.parametrize("tables", ["sample", "rough"])
@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_reference_implementation(outcome, job):
    expected_rows = list(EXPECTED[job](outcome.data_dir))
    assert expected_rows
    assert_same_rows(outcome.rows, expected_rows)
