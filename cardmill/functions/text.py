"""Text normalization, tokenization and regex matching. Whitespace and case handling are Unicode-aware."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
)

MISSING = "N/A"

# Every character with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Possessive quantifiers keep the JVM's regex engine from recursing on very long words.
WORD = r"[\p{L}\p{N}]++(?:[.\-][\p{L}\p{N}]++)*+"
SYMBOL = r"[^\s\x85\p{Z}\p{L}\p{N}]"
TOKEN = f"{WORD}|{SYMBOL}"
DECIMAL_NUMBER = r"(?U)\d+\.\d+"


def literal_pattern(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literal strings, preferring the longest."""
    escaped = (
        "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"
        for text in sorted(literals, key=len, reverse=True)
    )
    return "|".join(escaped)


def all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches from left to right; an empty array if there are none, null for null input."""
    return regexp_extract_all(text, lit(pattern), 0)


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the leftmost match or the given capture group; null if there is no match."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def fold(text: Column) -> Column:
    """Lowercase, trim and collapse whitespace, for comparing user-entered text."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def squeeze(text: Column) -> Column:
    """Remove all whitespace."""
    return regexp_replace(text, r"(?U)\s+", "")


def terms(text: Column) -> Column:
    """Split on whitespace into distinct lowercase terms; an empty array for null input."""
    return array_distinct(all_matches(lower(coalesce(text, lit(""))), r"(?U)\S+"))


def tokens(text: Column) -> Column:
    """Tokenize into words and single symbols, preserving case and internal dots and hyphens, e.g. ``i7-1165G7``."""
    return all_matches(text, TOKEN)


def normalize_text(text: Column) -> Column:
    """Lowercase the text, drop symbols and join the words with single spaces; an empty string for null input."""
    return lower(concat_ws(" ", all_matches(text, WORD)))


def words(text: Column) -> Column:
    """Return the words from ``normalize_text`` as an array."""
    return array_remove(split(normalize_text(text), " "), "")


def phrases(normalized_text: Column, length: int = 2) -> Column:
    """Extract all word n-grams of size ``length`` from the output of ``normalize_text``."""
    ngram_pattern = " ".join(["[^ ]++"] * length)
    return regexp_extract_all(
        normalized_text, lit(rf"\G(?=({ngram_pattern}))[^ ]++ ?"), 1
    )


def decimal_numbers(text: Column) -> Column:
    """Extract all numbers with a decimal point verbatim, as candidate prices in free text."""
    return all_matches(text, DECIMAL_NUMBER)


def digit_shape(text: Column) -> Column:
    """Replace each sequence of digits with ``9``, so ``$1,299.99`` becomes ``$9,9.9``."""
    return regexp_replace(text, "[0-9]+", "9")
