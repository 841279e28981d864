"""Naive reference implementations of the library's logic, using Python's built-in HTML parser and no Spark."""

from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from html.parser import HTMLParser
from itertools import accumulate

import regex

from tests.support import group_rows, table_rows

SELECTORS = {
    "name": ".s-item__title",
    "price": ".s-item__price",
    "shipping_cost": ".s-item__shipping",
    "condition": ".s-item__subtitle .SECONDARY_INFO",
    "url": ".s-item__link",
    "time_left": ".s-item__time-left",
    "seller_name": ".s-item__seller",
}
WORD = r"[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*"


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    parent: "Element | None"
    start: int = 0
    source: str | None = None
    children: list = field(default_factory=list)

    @property
    def classes(self) -> set[str]:
        return set(self.attributes.get("class", "").split())

    @property
    def visible(self) -> bool:
        declarations = regex.sub(
            r"\s", "", self.attributes.get("style", "").lower()
        ).split(";")
        is_hidden = "hidden" in self.attributes or {
            "display:none",
            "visibility:hidden",
        } & set(declarations)
        return not is_hidden and (self.parent is None or self.parent.visible)

    def text(self, without=()) -> str:
        parts = (
            child if isinstance(child, str) else child.text(without)
            for child in self.children
        )
        return "" if self.tag in without else "".join(parts)

    def prose(self) -> str:
        return self.text(without=("script", "style"))

    def descendants(self) -> list["Element"]:
        return [
            node
            for child in self.children
            if not isinstance(child, str)
            for node in (child, *child.descendants())
        ]

    def select(self, selector: str) -> list["Element"]:
        prefix, _, last_part = selector.rpartition(" ")
        tag, *classes = last_part.split(".")
        candidates = {
            node
            for scope in (self.select(prefix) if prefix else [self])
            for node in scope.descendants()
        }
        return [
            e
            for e in self.descendants()
            if e in candidates and tag in ("", e.tag) and set(classes) <= e.classes
        ]

    def texts(self, selector: str) -> list[str] | None:
        matches = self.select(selector)
        return [match.text() for match in matches if match.visible] if matches else None

    def shown(self, name: str, selector: str | None = None) -> str | None:
        if name == "url":
            return next(
                (link.attributes.get("href") for link in self.select(SELECTORS[name])),
                None,
            )
        return next(
            (strip(text) for text in self.texts(selector or SELECTORS[name]) or []),
            None,
        )

    def record(self) -> list:
        values = []
        for name, selector in SELECTORS.items():
            normalize = {"price": price_tokens, "shipping_cost": shipping_class}.get(
                name, strip
            )
            texts = self.texts(selector)
            if name == "url":
                values.append("N/A" if texts is None else self.shown(name))
            else:
                values.append(texts and [normalize(text) for text in texts])
        return values


class _TreeBuilder(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.html = html
        self.line_starts = list(
            accumulate((len(line) + 1 for line in html.split("\n")), initial=0)
        )
        self.open = [Element("", {}, None)]

    def here(self) -> int:
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def close_through(self, tag: str, end: int) -> None:
        while True:
            element = self.open.pop()
            element.source = self.html[
                element.start : end if element.tag == tag else self.here()
            ]
            if element.tag == tag:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "li" and [e.tag for e in self.open if e.tag in ("li", "ul", "ol")][
            -1:
        ] == ["li"]:
            self.close_through("li", self.here())
        attributes = {name: value or "" for name, value in reversed(attrs)}
        element = Element(
            tag, attributes, self.open[-1], self.here(), self.html[self.here() :]
        )
        self.open[-1].children.append(element)
        if tag in ("br", "hr", "img", "input", "link", "meta"):
            element.source = self.get_starttag_text()
        else:
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            self.close_through(tag, self.html.index(">", self.here()) + 1)

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder(html or "")
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


class Fetch:
    """A page table row together with the fields parsed from its HTML."""

    def __init__(self, row: dict) -> None:
        vars(self).update(row)
        self.root = parse(self.html)
        self.cards = self.root.select("li.s-item")
        links = [
            link for link in self.root.select("a.pagination__next") if link.visible
        ]
        self.has_next = bool(links)
        self.next_url = links[0].attributes.get("href") if links else None
        lang = next(
            (
                element.attributes.get("lang", "")
                for element in self.root.select("html")
            ),
            "",
        )
        self.language = lang.lower().split("-")[0] or None


@cache
def fetches(data_dir: str, table: str = "listing_pages") -> list[Fetch]:
    return [Fetch(row) for row in table_rows(data_dir, table)]


def flatten_cards(pages) -> list[tuple[Fetch, int, Element]]:
    return [(page, pos, card) for page in pages for pos, card in enumerate(page.cards)]


def get_latest_fetches(pages) -> list[Fetch]:
    by_page = group_rows(pages, lambda page: (page.crawl_id, page.page_no))
    return [
        max(by_page[key], key=lambda page: (page.fetched_at, page.page_id))
        for key in sorted(by_page)
    ]


def load_pages_by_crawl(data_dir: str) -> dict[int, dict[int, Fetch]]:
    by_crawl = group_rows(
        get_latest_fetches(fetches(data_dir)), lambda page: page.crawl_id
    )
    return {
        crawl_id: {page.page_no: page for page in pages}
        for crawl_id, pages in by_crawl.items()
    }


def get_reachable_pages(
    pages: dict[int, Fetch], limit: int | None = None
) -> list[Fetch]:
    path = []
    while (
        len(path) + 1 in pages
        and (limit is None or len(path) < limit)
        and (not path or path[-1].has_next)
    ):
        path.append(pages[len(path) + 1])
    return path


def runs(data_dir: str) -> dict[int, dict]:
    return {row["crawl_id"]: row for row in table_rows(data_dir, "crawls")}


def card_key(row: dict) -> tuple:
    return row["crawl_id"], row["page_no"], row["pos"]


@cache
def attributes(data_dir: str) -> dict[tuple, dict]:
    return {card_key(row): row for row in table_rows(data_dir, "listing_attrs")}


def load_distinct_cards(data_dir: str) -> list[dict]:
    """Return deduplicated cards in chronological order, enriched with item number, dollar price and CPU."""
    cards = {card_key(row): row for row in table_rows(data_dir, "listing_texts")}
    return [
        row
        | {
            "item_no": item_no(row["url"]),
            "price": parse_dollar_price(row["price"]),
            "cpu": attributes(data_dir).get(key, {}).get("cpu"),
        }
        for key, row in sorted(
            cards.items(), key=lambda entry: (entry[1]["seen_at"], entry[0])
        )
    ]


def load_latest_offers(data_dir: str) -> dict[str, dict]:
    return {
        card["item_no"]: card
        for card in load_distinct_cards(data_dir)
        if card["item_no"]
    }


def strip(text: str | None) -> str | None:
    return text and regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def normalize_text(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def tokenize_words(text: str | None) -> list[str]:
    return [word.lower() for word in regex.findall(WORD, text or "")]


def item_no(url: str | None) -> str | None:
    return next(iter(regex.findall("/itm/([0-9]+)", url or "")), None)


def parse_dollar_price(text: str | None) -> Decimal | None:
    number = strip(regex.sub("[$, ]", "", text or ""))
    if (
        regex.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", number)
        and abs(Decimal(number)) < 10**16
    ):
        return Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return None


def price_tokens(text: str) -> str:
    return (
        ", ".join(
            regex.findall(r"\$\d+(?:\.\d\d)?", text)
            or regex.findall(r"\d+\s+000\s+тенге", text)
        )
        or "N/A"
    )


def shipping_class(text: str) -> str:
    charge = (
        regex.search(r"\+\$\d+\.\d\d shipping", text)
        and regex.search(r"\$(\d+\.\d\d)", text)[1]
    )
    return (
        ("Free shipping" in text and "Free")
        or ("Free local pickup" in text and "Local")
        or charge
        or "No shipping info"
    )


def parse_shipping_charge(text: str | None) -> Decimal | None:
    return parse_dollar_price(shipping_class(text or "").replace("Free", "0"))


def clean_name(title: str | None, lexicon: dict[str, str]) -> str:
    tokens = regex.findall(rf"{WORD}|[^\s\p{{Z}}\p{{L}}\p{{N}}]", title or "")
    tags = (
        lexicon.get(token.lower(), "NOUN" if regex.match(WORD, token) else "PUNCT")
        for token in tokens
    )
    return name_from_tags(tokens, tags)


def name_from_tags(tokens, tags) -> str:
    return (
        " ".join(
            token
            for token, tag in zip(tokens, tags, strict=True)
            if tag in ("PROPN", "NUM", "NOUN", "ADJ")
        )
        or "N/A"
    )
