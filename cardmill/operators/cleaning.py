"""Clean listings by parsing monetary columns and reducing titles to the words that describe the product."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
)

from cardmill.functions.money import dollar_price, shipping_charge
from cardmill.functions.text import (
    MISSING,
    SYMBOL,
    WORD,
    all_matches,
    literal_pattern,
    tokens,
)
from cardmill.operators.grouping import join_lookup

# Part-of-speech (POS) tags of the words that describe a product.
CONTENT_POS_TAGS = ("PROPN", "NUM", "NOUN", "ADJ")
MONEY_CLEANERS = {"price": dollar_price, "shipping_cost": shipping_charge}
MAX_INLINE_WORDS = 5_000

_HAS_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def clean_columns(
    listings: DataFrame,
    cleaners: Mapping[str, Callable[[Column], Column]] = MONEY_CLEANERS,
) -> DataFrame:
    """Apply each cleaner to its string column. All other columns, including already numeric ones, are unchanged."""
    string_cols = {
        column for column, data_type in listings.dtypes if data_type == "string"
    }
    return listings.withColumns(
        {
            column: clean(col(column))
            for column, clean in cleaners.items()
            if column in string_cols
        }
    )


def infer_pos_tag(token: Column) -> Column:
    """Infer the POS tag of an out-of-vocabulary token from its characters."""
    return (
        when(token.rlike(r"\A\p{N}++(?:\.\p{N}++)*+\z"), "NUM")
        .when(~token.rlike(_HAS_LETTER_OR_DIGIT), "PUNCT")
        .when(token.rlike(r"[\p{Lu}\p{N}]"), "PROPN")
        .otherwise("NOUN")
    )


def tag_by_lexicon(
    titles: DataFrame, lexicon: DataFrame, key_cols: Sequence[str], column: str = "name"
) -> DataFrame:
    """Tokenize and POS-tag titles, returning the key columns, a 0-based ``token_no``, ``token`` and ``tag`` per token."""
    exploded = titles.select(
        *key_cols, posexplode(tokens(col(column))).alias("token_no", "token")
    )
    joined = join_lookup(
        exploded.withColumn("word", lower("token")),
        lexicon.select("word", "tag"),
        ["word"],
        "left",
    )
    return joined.select(
        *key_cols,
        "token_no",
        "token",
        coalesce("tag", infer_pos_tag(col("token"))).alias("tag"),
    )


def join_name_tokens(name_tokens: Column) -> Column:
    """Join tokens into a space-separated title, or return ``N/A`` if there are none."""
    return coalesce(nullif(array_join(name_tokens, " "), lit("")), lit(MISSING))


def build_name_from_tagged_tokens(tagged_tokens: Column) -> Column:
    """Build a clean name from the content words in an array of ``(token, tag)`` structs."""
    return join_name_tokens(
        F.filter(tagged_tokens, lambda entry: entry["tag"].isin(*CONTENT_POS_TAGS))[
            "token"
        ]
    )


def clean_names(
    listings: DataFrame,
    lexicon: DataFrame,
    column: str = "name",
    max_inline_words: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Reduce titles to their proper nouns, numbers, nouns and adjectives.

    By default words are kept and symbols are dropped, so only lexicon entries that override this matter. Up to
    ``max_inline_words`` overrides are inlined in the expression to avoid a shuffle. Above that, the lexicon is joined
    to the tokens of the distinct titles, with the same result.
    """
    is_word = col("word").rlike(_HAS_LETTER_OR_DIGIT)
    overrides = lexicon.where(col("tag").isin(*CONTENT_POS_TAGS) != is_word).select(
        "word", is_word.alias("is_word")
    )
    override_rows = overrides.take(max_inline_words + 1)
    if len(override_rows) > max_inline_words:
        tagged = tag_by_lexicon(
            listings.select(column).distinct(), lexicon, [column], column
        )
        sorted_tokens = sort_array(collect_list(struct("token_no", "token", "tag")))
        cleaned = tagged.groupBy(column).agg(
            build_name_from_tagged_tokens(sorted_tokens).alias("_clean")
        )
        joined = join_lookup(listings, cleaned, [column], "left")
        return joined.withColumn(column, coalesce("_clean", lit(MISSING))).drop(
            "_clean"
        )

    stop_words = [row.word for row in override_rows if row.is_word]
    allowed_symbols = [
        row.word for row in override_rows if not row.is_word and len(row.word) == 1
    ]
    token_pattern = (
        f"{WORD}|(?={SYMBOL})(?iu:{literal_pattern(allowed_symbols)})"
        if allowed_symbols
        else WORD
    )
    content_tokens = F.filter(
        all_matches(col(column), token_pattern),
        lambda token: ~lower(token).isin(*stop_words),
    )
    return listings.withColumn(column, content_tokens).withColumn(
        column, join_name_tokens(col(column))
    )


def clean_listings(
    listings: DataFrame,
    lexicon: DataFrame,
    cleaners: Mapping[str, Callable[[Column], Column]] = MONEY_CLEANERS,
) -> DataFrame:
    """Convert display strings into typed listings by applying ``cleaners`` and cleaning titles, preserving all rows."""
    cleaned = clean_columns(listings, cleaners)
    return cleaned if "name" in cleaners else clean_names(cleaned, lexicon)
