"""HTML parsing stage: a single Arrow pass that replaces each page's ``html`` with the requested values.

Spark cannot push filters or column pruning through a Python stage, so callers should filter and select first and
pass only the extractors they need. The HTML is dropped here and never reaches a downstream shuffle.
As Python objects, extracted values use many times the memory of their HTML, so they are emitted in small batches.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from cardmill.batches import limit_arrow_batch_size, slice_batches
from cardmill.operators.markup import (
    ANY_ELEMENT,
    WHOLE_PAGE,
    Page,
    Selector,
    TagCache,
    parse_selector,
)
from cardmill.workspace import repartition_small_input

CARD_SELECTOR = "li.s-item"


@dataclass(frozen=True)
class Extractor:
    """An Arrow data type and a function that extracts a value of that type from a page or card element."""

    data_type: pa.DataType
    take: Callable[[Page, int], Any]


def _build_matcher(
    selector: str, visible_only: bool
) -> Callable[[Page, int], list[int]]:
    steps = parse_selector(selector)
    if visible_only:
        return lambda page, scope: [
            element for element in page.select(steps, scope) if not page.hidden[element]
        ]
    return lambda page, scope: page.select(steps, scope)


def _first_match_extractor(
    selector: str,
    visible_only: bool,
    get_value: Callable[[Page, int], str | None],
    missing: str | None = None,
) -> Extractor:
    matcher = _build_matcher(selector, visible_only)

    def extract(page: Page, scope: int) -> str | None:
        matches = matcher(page, scope)
        return get_value(page, matches[0]) if matches else missing

    return Extractor(pa.string(), extract)


def match_count(selector: str, *, visible_only: bool = False) -> Extractor:
    """Build an extractor that counts the matching elements."""
    matcher = _build_matcher(selector, visible_only)
    return Extractor(pa.int64(), lambda page, scope: len(matcher(page, scope)))


def is_visible(selector: str) -> Extractor:
    """Build an extractor that checks whether any matching element is visible."""
    matcher = _build_matcher(selector, visible_only=True)
    return Extractor(pa.bool_(), lambda page, scope: bool(matcher(page, scope)))


def visible_texts(selector: str) -> Extractor:
    """Build an extractor for the text of each visible match: null if nothing matches, empty if all are hidden."""
    steps = parse_selector(selector)

    def extract(page: Page, scope: int) -> list[str] | None:
        matches = page.select(steps, scope)
        return (
            [page.text(element) for element in matches if not page.hidden[element]]
            if matches
            else None
        )

    return Extractor(pa.list_(pa.string()), extract)


def first_visible_text(selector: str) -> Extractor:
    """Build an extractor for the text of the first visible match."""
    return _first_match_extractor(selector, True, Page.text)


def first_attribute(
    selector: str, name: str, *, visible_only: bool = False, missing: str | None = None
) -> Extractor:
    """Build an extractor for an attribute of the first match: null if absent, ``missing`` if nothing matches."""
    name = name.lower()
    return _first_match_extractor(
        selector,
        visible_only,
        lambda page, element: page.attribute(element, name),
        missing,
    )


def first_outer_html(selector: str) -> Extractor:
    """Build an extractor for the unmodified outer HTML of the first match."""
    return _first_match_extractor(selector, False, Page.source)


def plain_text() -> Extractor:
    """Build an extractor for all text, visible or hidden, excluding scripts, styles and comments."""
    return Extractor(pa.string(), Page.prose)


def displayed_text() -> Extractor:
    """Build an extractor for visible text, with markup replaced by spaces."""
    return Extractor(pa.string(), Page.displayed)


def in_isolation(extractor: Extractor) -> Extractor:
    """Run an extractor on a card as a standalone fragment, so the card itself can match and no ancestor hides it."""
    return Extractor(
        extractor.data_type,
        lambda page, card: extractor.take(page.excerpt(card), WHOLE_PAGE),
    )


def unless_all_match(selectors: Iterable[str], extractor: Extractor) -> Extractor:
    """Wrap an extractor to run only if at least one selector has no matches, and return null otherwise."""
    parsed_selectors = [parse_selector(selector) for selector in selectors]

    def extract(page: Page, scope: int) -> Any:
        return (
            None
            if all(page.select(steps, scope) for steps in parsed_selectors)
            else extractor.take(page, scope)
        )

    return Extractor(extractor.data_type, extract)


def _all_matches_extractor(
    steps: Selector, extractors: Mapping[str, Extractor]
) -> Extractor:
    extract_fns = [extractor.take for extractor in extractors.values()]

    def extract(page: Page, scope: int) -> list[tuple]:
        return [
            tuple([fn(page, element) for fn in extract_fns])
            for element in page.select(steps, scope)
        ]

    return Extractor(
        pa.list_(
            pa.struct(
                {name: extractor.data_type for name, extractor in extractors.items()}
            )
        ),
        extract,
    )


def inner_elements(*details: str, within: str | None = None) -> Extractor:
    """Build an extractor for a struct of the named ``ELEMENT_DETAILS`` per element, optionally scoped by ``within``."""
    steps = (*(parse_selector(within) if within else ()), ANY_ELEMENT)
    return _all_matches_extractor(
        steps, {detail: ELEMENT_DETAILS[detail] for detail in details}
    )


ELEMENT_DETAILS = {
    "classes": Extractor(
        pa.string(), lambda page, element: page.attribute(element, "class")
    ),
    "outer_classes": Extractor(
        pa.string(),
        lambda page, element: page.attribute(page.parents[element], "class"),
    ),
    "visible": Extractor(pa.bool_(), lambda page, element: not page.hidden[element]),
    "text": Extractor(pa.string(), Page.text),
    "displayed_text": displayed_text(),
    "source": Extractor(pa.string(), Page.source),
}


def parse_pages(
    pages: DataFrame,
    per_page: Mapping[str, Extractor] | None = None,
    per_card: Mapping[str, Extractor] | None = None,
    card_selector: str = CARD_SELECTOR,
    *,
    cards_if: str | None = None,
    report_errors: bool = False,
) -> DataFrame:
    """Replace ``html`` with one column per page extractor, plus a ``cards`` array if card extractors are given.

    Null HTML is treated as an empty page. ``cards_if`` names a boolean column; where it is false or null, card
    extraction is skipped and ``cards`` is null. An extraction error fails the job unless ``report_errors`` is set,
    in which case the page is treated as empty and the error is recorded in ``parse_error`` for the caller to report.
    """
    extractors = dict(per_page or {})
    if per_card:
        extractors["cards"] = _all_matches_extractor(
            parse_selector(card_selector), per_card
        )
    types = {name: extractor.data_type for name, extractor in extractors.items()}
    result_type = pa.struct(
        types | ({"parse_error": pa.string()} if report_errors else {})
    )

    def parse_page(html: str, cache: TagCache, with_cards: bool) -> dict[str, Any]:
        page = Page(html, cache)
        return {
            name: extractors[name].take(page, WHOLE_PAGE)
            for name in extractors
            if with_cards or name != "cards"
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            cache, rows = TagCache(), []
            card_flags = (
                batch[cards_if].to_pylist() if cards_if else [True] * len(batch)
            )
            for html, with_cards in zip(batch["html"], card_flags, strict=True):
                try:
                    rows.append(parse_page(html.as_py() or "", cache, with_cards))
                except (ValueError, OverflowError) as error:
                    if not report_errors:
                        raise
                    rows.append(
                        parse_page("", cache, with_cards)
                        | {"parse_error": f"{type(error).__name__}: {error}"}
                    )
            passthrough = batch.drop_columns("html")
            columns = [*passthrough.columns, *pa.array(rows, result_type).flatten()]
            yield pa.RecordBatch.from_arrays(
                columns, names=[*passthrough.schema.names, *result_type.names]
            )

    schema = StructType(
        [*pages.drop("html").schema.fields, *from_arrow_type(result_type).fields]
    )
    return limit_arrow_batch_size(repartition_small_input(pages)).mapInArrow(
        parse_batches, schema
    )


def explode_cards(parsed: DataFrame, *page_columns: str) -> DataFrame:
    """Return one row per card with the given page columns, a zero-based ``pos`` and the extracted values."""
    cards = parsed.select(*page_columns, posexplode("cards").alias("pos", "card"))
    return cards.select(*page_columns, "pos", "card.*")
