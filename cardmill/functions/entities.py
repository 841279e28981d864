"""Extract entities from a card's plain text using regex rules or manual annotations."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, substring, when

from cardmill.functions.money import PRICE_PATTERNS, SHIPPING_PATTERNS
from cardmill.functions.text import first_match, literal_pattern
from cardmill.options import CONDITIONS

ENTITY_PATTERNS = {
    "price": PRICE_PATTERNS,
    "shipping cost": SHIPPING_PATTERNS,
    "condition": (literal_pattern(CONDITIONS),),
}
# Maps each record field to its entity label.
FIELD_LABELS = {
    "price": "price",
    "shipping_cost": "shipping cost",
    "condition": "condition",
}


def earliest_match(text: Column, patterns: Sequence[str]) -> Column:
    """Return the leftmost match of any pattern verbatim, or null if none matches."""
    return first_match(
        text, "(?U)" + "|".join(f"(?:{pattern})" for pattern in patterns)
    )


def first_annotation(text: Column, entities: Column, label: Column) -> Column:
    """Return the first annotation for ``label``, or null if it is missing, empty or out of bounds."""
    annotation = get(F.filter(entities, lambda entity: entity["label"] == label), 0)
    start = annotation["first_char"].cast("long")
    length = annotation["n_chars"]
    return when(
        (start >= 0) & (length > 0) & (start + length <= F.length(text)), annotation
    )


def annotated_text(text: Column, entities: Column, label: Column) -> Column:
    """Return the text span of the first annotation for ``label``, or null if it is missing or invalid."""
    annotation = first_annotation(text, entities, label)
    return substring(text, annotation["first_char"] + 1, annotation["n_chars"])
