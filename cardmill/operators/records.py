"""Extract listing records from result pages using per-field selectors and cleaning functions."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from cardmill.functions.columns import map_columns
from cardmill.functions.entities import ENTITY_PATTERNS, FIELD_LABELS, earliest_match
from cardmill.functions.money import price_tokens, shipping_class
from cardmill.functions.text import MISSING, is_blank, strip
from cardmill.operators.parsing import (
    Extractor,
    explode_cards,
    first_attribute,
    first_visible_text,
    match_count,
    parse_pages,
    plain_text,
    visible_texts,
)


@dataclass(frozen=True)
class Field:
    """A field of the listing record. If ``attribute`` is set, it is read from the first match, visible or not."""

    name: str
    selector: str
    tidy: Callable[[Column], Column] = strip
    attribute: str | None = None


# Marketplace selectors for the seven fields, in record order.
FIELDS = (
    Field("name", ".s-item__title"),
    Field("price", ".s-item__price", price_tokens),
    Field("shipping_cost", ".s-item__shipping", shipping_class),
    Field("condition", ".s-item__subtitle .SECONDARY_INFO"),
    Field("url", ".s-item__link", attribute="href"),
    Field("time_left", ".s-item__time-left"),
    Field("seller_name", ".s-item__seller"),
)
SELECTORS = {field.name: field.selector for field in FIELDS}
FALLBACK_PATTERNS = {
    field: ENTITY_PATTERNS[label] for field, label in FIELD_LABELS.items()
}


def get_fields_by_name(*names: str) -> tuple[Field, ...]:
    """Return the standard fields with these names, in the order given."""
    by_name = {field.name: field for field in FIELDS}
    return tuple(by_name[name] for name in names)


def build_visible_extractors(fields: Iterable[Field] = FIELDS) -> dict[str, Extractor]:
    """Build the card extractors required by ``extract_visible_values``."""
    return {
        field.name: (
            first_attribute(field.selector, field.attribute)
            if field.attribute
            else first_visible_text(field.selector)
        )
        for field in fields
    }


def extract_visible_values(
    parsed: DataFrame, *page_columns: str, fields: Iterable[Field] = FIELDS
) -> DataFrame:
    """Return one row per card with each text field's first visible value, stripped, or null if there is none."""
    text_fields = [field.name for field in fields if not field.attribute]
    return map_columns(
        explode_cards(parsed, *page_columns), dict.fromkeys(text_fields, strip)
    )


def build_record_extractors(fields: Iterable[Field] = FIELDS) -> dict[str, Extractor]:
    """Build the card extractors required by ``extract_card_records``."""
    return {
        field.name: (
            first_attribute(field.selector, field.attribute, missing=MISSING)
            if field.attribute
            else visible_texts(field.selector)
        )
        for field in fields
    }


def extract_card_records(
    parsed: DataFrame, *page_columns: str, fields: Iterable[Field] = FIELDS
) -> DataFrame:
    """Return one row per card with a cleaned value per visible match: null if none match, empty if all are hidden."""
    return clean_matches(explode_cards(parsed, *page_columns), fields)


def clean_matches(cards: DataFrame, fields: Iterable[Field] = FIELDS) -> DataFrame:
    """Apply each field's ``tidy`` function to its matched texts."""
    return map_columns(
        cards,
        {
            field.name: partial(_clean_texts, tidy=field.tidy)
            for field in fields
            if not field.attribute
        },
    )


def _clean_texts(texts: Column, tidy: Callable[[Column], Column]) -> Column:
    return transform(texts, lambda text: tidy(text))


def build_fallback_extractors(selectors: Mapping[str, str]) -> dict[str, Extractor]:
    """Build the card extractors required by ``extract_field_values``."""
    return {
        **{field: visible_texts(selector) for field, selector in selectors.items()},
        "card_text": plain_text(),
    }


def extract_field_values(
    parsed: DataFrame,
    *page_columns: str,
    fields: Iterable[str],
    fallback: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return one row per card and field with the extracted ``value`` and its ``origin``.

    If a selector has no matches, the field's ``fallback`` patterns are applied to the card's full text.
    Hidden fields stay null, since they are still in the markup and the site hid them intentionally.
    """

    def build_field_struct(field: str) -> Column:
        patterns = (fallback or {}).get(field)
        fallback_value = (
            earliest_match(col("card_text"), patterns)
            if patterns
            else lit(None).cast("string")
        )
        selector_matched = col(field).isNotNull()
        value = when(selector_matched, strip(get(field, 0))).otherwise(fallback_value)
        return struct(
            lit(field).alias("field"),
            selector_matched.alias("selected"),
            value.alias("value"),
        )

    per_field = explode_cards(parsed, *page_columns).select(
        *page_columns, "pos", inline(array(*map(build_field_struct, fields)))
    )
    has_match = col("selected") | col("value").isNotNull()
    return per_field.select(
        *page_columns,
        "pos",
        "field",
        when(has_match, col("value")).otherwise(MISSING).alias("value"),
        when(col("selected"), "selector")
        .when(has_match, "fallback")
        .otherwise("none")
        .alias("origin"),
    )


def extract_page_fields(pages: DataFrame, selectors: Mapping[str, str]) -> DataFrame:
    """Return ``n_matches``, ``texts`` and ``first_href`` per page and field, searching whole pages from any site."""
    extractors, field_structs = {}, []
    for index, (field, selector) in enumerate(selectors.items()):
        field_extractors = {
            "n_matches": match_count(selector),
            "texts": visible_texts(selector),
            "first_href": first_attribute(selector, "href"),
        }
        extractors.update(
            {
                f"{name}_{index}": extractor
                for name, extractor in field_extractors.items()
            }
        )
        field_structs.append(
            struct(
                lit(field).alias("field"),
                *(col(f"{name}_{index}").alias(name) for name in field_extractors),
            )
        )
    matches = parse_pages(pages, extractors).select(
        *pages.drop("html").columns, inline(array(*field_structs))
    )
    return matches.withColumn("texts", transform("texts", strip))


def parse_with_errors(
    pages: DataFrame,
    per_card: Mapping[str, Extractor],
    per_page: Mapping[str, Extractor] | None = None,
    cards_if: str | None = None,
) -> DataFrame:
    """Parse cards, recording an error in ``fault`` for pages whose HTML is null, blank or fails to parse."""
    html = col("html")
    validated = pages.withColumn(
        "fault", when(html.isNull(), "null html").when(is_blank(html), "blank html")
    )
    parsed = parse_pages(
        validated, per_page, per_card, cards_if=cards_if, report_errors=True
    )
    return parsed.withColumn("fault", coalesce("fault", "parse_error")).drop(
        "parse_error"
    )


def get_failed_pages(parsed: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``reason`` for each page that ``parse_with_errors`` could not parse."""
    return parsed.where(col("fault").isNotNull()).select(
        "page_id", col("fault").alias("reason")
    )
