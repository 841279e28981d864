"""Prices and shipping costs: from displayed text to tokens, classes and numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    exists,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    size,
    struct,
    transform,
    translate,
    when,
)

from cardmill.functions.text import MISSING, all_matches, first_match, literal_pattern

MONEY_TYPE = "decimal(18,2)"

# Price and shipping formats used by the marketplace.
DOLLAR_PATTERN = r"\$\d+(?:\.\d{2})?"
TENGE_PATTERN = r"\d+\s+000\s+тенге"
PRICE_PATTERNS = (DOLLAR_PATTERN, TENGE_PATTERN)
FREE_SHIPPING = "Free shipping"
PAID_SHIPPING = r"\+\$\d+\.\d{2} shipping"
LOCAL_PICKUP = "Free local pickup"
SHIPPING_PATTERNS = (FREE_SHIPPING, PAID_SHIPPING, LOCAL_PICKUP)
SHIPPING_AMOUNT = r"\$(\d+\.\d{2})"
FREE_WORDS = ("Free", "Бесплатная")

# Full-match patterns per currency for prices with whitespace removed. Group 1 is the amount or a range's lower bound.
CURRENCY_PATTERNS = {
    "USD": r"\A\$(\d[\d,]*(?:\.\d+)?)(?:to\$\d[\d,]*(?:\.\d+)?)?\z",
    "KZT": r"\A(\d+)тенге\z",
    "EUR": r"\AEUR(\d[\d.]*,\d\d)\z",
}
DECIMAL_COMMA_CURRENCIES = ("EUR",)

_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?)\s*+\z"
)
# Rescaling by an exponent of over four digits could stall a task for minutes. Such values round to zero or overflow.
_ROUNDS_TO_ZERO_PATTERN = r"(?U)\A\s*+[+-]?(?=\.?[0-9])(?:0*+\.?0*+[eE][+-]?[0-9]++|[0-9]*+\.?[0-9]*+[eE]-0*+[0-9]{5,}+)\s*+\z"


def to_money(text: Column) -> Column:
    """Cast a numeric string to ``MONEY_TYPE``, rounding half up; null for invalid input, ``NaN`` or overflow."""
    return coalesce(
        first_match(text, _NUMBER_PATTERN, 1).try_cast(MONEY_TYPE),
        when(text.rlike(_ROUNDS_TO_ZERO_PATTERN), 0).cast(MONEY_TYPE),
    )


def dollar_price(text: Column) -> Column:
    """Parse a dollar price, e.g. ``$1,299.99`` to 1299.99; null for ranges and other currencies."""
    return to_money(_remove_chars(text, "$, "))


def price_tokens(text: Column, patterns: Sequence[str] = PRICE_PATTERNS) -> Column:
    """Return all matches of the first matching pattern as a comma-separated string, or ``N/A`` if none matches.

    The default dollar pattern stops at a thousands separator for compatibility with existing sheets. Use
    ``dollar_price`` on the original text when the actual amount is needed.
    """
    matches = [
        nullif(array_join(all_matches(text, f"(?U){pattern}"), ", "), lit(""))
        for pattern in patterns
    ]
    return coalesce(*matches, when(text.isNotNull(), MISSING))


def shipping_class(text: Column) -> Column:
    """``Free``, ``Local``, the first dollar amount of a paid offer, or ``No shipping info``."""
    return (
        when(text.contains(FREE_SHIPPING), "Free")
        .when(text.contains(LOCAL_PICKUP), "Local")
        .when(
            text.rlike(f"(?U){PAID_SHIPPING}"),
            regexp_extract(text, f"(?U){SHIPPING_AMOUNT}", 1),
        )
        .when(text.isNotNull(), "No shipping info")
    )


def shipping_number(text: Column) -> Column:
    """Parse a plain amount; zero if the text contains "free" in English or Russian (case-insensitive), else null."""
    is_free = lower(text).rlike(literal_pattern(word.lower() for word in FREE_WORDS))
    return coalesce(
        to_money(_remove_chars(text, "$,")), when(is_free, lit(0).cast(MONEY_TYPE))
    )


def shipping_charge(text: Column) -> Column:
    """Parse the shipping cost from displayed text. Local pickup is treated as unknown (null), not free."""
    is_paid = text.rlike(PAID_SHIPPING) & ~text.contains(LOCAL_PICKUP)
    amount = regexp_extract(text, SHIPPING_AMOUNT, 1).try_cast(MONEY_TYPE)
    return when(text.contains(FREE_SHIPPING), lit(0).cast(MONEY_TYPE)).when(
        is_paid, amount
    )


def loose_shipping_amounts(texts: Column) -> Column:
    """Extract the first number from each shipping text; ``['0.0']`` if any says free, null if there are no texts."""
    is_free = exists(texts, lambda text: text.rlike(literal_pattern(FREE_WORDS)))
    amounts = array_remove(
        transform(texts, lambda text: regexp_extract(text, r"(?U)[\d.]+", 0)), ""
    )
    return when(is_free, array(lit("0.0"))).when(size(texts) > 0, amounts)


def currency_amount(compact: Column) -> Column:
    """Parse a whitespace-free price into a struct of ``currency`` and ``amount``; null for unknown formats."""
    candidates = []
    for currency, pattern in CURRENCY_PATTERNS.items():
        raw = regexp_extract(compact, pattern, 1)
        normalized = (
            translate(raw, ",.", ".")
            if currency in DECIMAL_COMMA_CURRENCIES
            else _remove_chars(raw, ",")
        )
        candidates.append(
            when(
                compact.rlike(pattern),
                struct(lit(currency), normalized.try_cast("double")),
            )
        )
    return coalesce(*candidates).cast("struct<currency: string, amount: double>")


def to_cents(amount: Column) -> Column:
    """Convert a monetary amount to integer cents."""
    return (amount * 100).cast("long")


def _remove_chars(text: Column, characters: str) -> Column:
    for character in characters:
        text = replace(text, lit(character))
    return text
