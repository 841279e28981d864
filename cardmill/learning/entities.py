"""Learning where price, shipping cost and condition stand in a card's plain text.

The text is split at white space and every piece is tagged with the label that it lies in, or as lying outside all.
The neighbours tell a price from ``Was $499`` and a condition from ``New battery``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    explode,
    get,
    left,
    lit,
    map_from_arrays,
    regexp_count,
    size,
    struct,
    transform,
    when,
)

from cardmill.functions.entities import ENTITY_PATTERNS, FIELD_LABELS, first_annotation
from cardmill.functions.text import MISSING, all_matches, digit_shape, squeeze, strip
from cardmill.learning.tagger import Tagger
from cardmill.operators.parsing import (
    displayed_text,
    explode_cards,
    inner_elements,
    match_count,
    in_isolation,
    parse_pages,
    unless_all_match,
)
from cardmill.operators.records import SELECTORS

LABELS = tuple(ENTITY_PATTERNS)
OUTSIDE_TAG = ""

_TAGGER = Tagger(
    lambda token: digit_shape(squeeze(token)),
    windows=((0,), (-1, 0), (0, 1), (-1, 0, 1), (-2, -1, 0), (0, 1, 2)),
    doubt=0.5,
)


def _pieces(text: Column) -> Column:
    """Tokenize text, keeping trailing whitespace so that consecutive tokens concatenate to an exact substring."""
    return all_matches(coalesce(text, lit("")), r"(?U)\S+\s*")


def train_entity_model(
    cards: DataFrame, path: str, labels: Sequence[str] = LABELS
) -> None:
    """Train and save a tagger from ``text`` and its hand-annotated ``entities``."""
    text = col("text")

    def token_index(char_offset: Column) -> Column:
        return regexp_count(left(text, char_offset + 1), lit(r"(?U)\S+")) - 1

    def to_token_span(entity: Column) -> Column:
        first = token_index(entity["first_char"])
        last = token_index(entity["first_char"] + entity["n_chars"] - 1)
        return struct(
            entity["label"].alias("label"), first.alias("first"), last.alias("last")
        )

    def tag_token(_: Column, index: Column) -> Column:
        enclosing_span = get(
            F.filter("spans", lambda span: index.between(span["first"], span["last"])),
            0,
        )
        return coalesce(enclosing_span["label"], lit(OUTSIDE_TAG))

    entities = array_compact(
        array(
            *(first_annotation(text, col("entities"), lit(label)) for label in labels)
        )
    )
    tokenized = cards.select(
        _pieces(text).alias("tokens"), transform(entities, to_token_span).alias("spans")
    )
    _TAGGER.train(tokenized.withColumn("tags", transform("tokens", tag_token)), path)


def find_entities(
    cards: DataFrame, path: str, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return one row per card and ``label`` with the first ``entity`` the saved model finds in ``text``, or null."""
    label, start = col("label"), col("start")
    matches_label = transform(
        F.slice("tagged.tag", start + 1, size("tagged")), lambda tag: tag == label
    )
    length = array_position(array_append(matches_label, False), False).cast("int")
    entity = when(
        start > 0, strip(array_join(F.slice("tagged.token", start, length), ""))
    )
    return (
        _TAGGER.tag(cards.withColumn("tokens", _pieces(col("text"))), path)
        .withColumn("label", explode(lit(list(labels))))
        .withColumn("start", array_position("tagged.tag", label).cast("int"))
        .select(*cards.columns, "label", entity.alias("entity"))
    )


def recover_fields(fetches: DataFrame, path: str) -> DataFrame:
    """Return the predicted ``entity`` and its ``markup`` for each card and ``field`` whose selector has no match."""
    extractors = {field: match_count(SELECTORS[field]) for field in FIELD_LABELS}
    # Extract inner elements in the same pass: a second parse stage would start a second Python worker per core.
    elements = in_isolation(inner_elements("visible", "displayed_text", "source"))
    extractors |= {
        "text": displayed_text(),
        "elements": unless_all_match(map(SELECTORS.get, FIELD_LABELS), elements),
    }
    cards = explode_cards(
        parse_pages(fetches.select("page_id", "html"), per_card=extractors), "page_id"
    )
    missing = array_compact(
        array(*(when(col(field) == 0, field) for field in FIELD_LABELS))
    ).alias("missing")
    incomplete_cards = cards.select(
        "page_id", "pos", "text", "elements", missing
    ).where(size("missing") > 0)

    label_to_field = map_from_arrays(
        lit(list(FIELD_LABELS.values())), lit(list(FIELD_LABELS))
    )
    return (
        find_entities(incomplete_cards, path)
        .withColumn("field", label_to_field[col("label")])
        .where(array_contains("missing", col("field")))
        .select(
            "page_id",
            "pos",
            "field",
            "entity",
            _enclosing_markup(col("elements"), col("entity")).alias("markup"),
        )
    )


def _enclosing_markup(elements: Column, entity: Column) -> Column:
    """Return the markup of the smallest visible element whose text contains the entity, or ``N/A``."""
    matches = F.filter(
        elements,
        lambda element: element["visible"] & element["displayed_text"].contains(entity),
    )
    with_length = transform(
        matches["source"],
        lambda source: struct(F.length(source), source.alias("source")),
    )
    return coalesce(array_min(with_length)["source"], lit(MISSING))
