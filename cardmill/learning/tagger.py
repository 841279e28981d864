"""A trainable sequence tagger, used for part-of-speech tagging of titles and field extraction from card text."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    transform,
)

from cardmill.functions.text import digit_shape, tokens
from cardmill.learning.rules import FALLBACK_WEIGHT, apply_rules, context, learn_rules
from cardmill.operators.cleaning import build_name_from_tagged_tokens


@dataclass(frozen=True)
class Tagger:
    """Tags each token using the highest-confidence rule that matches the token and its neighbours.

    ``normalize`` maps tokens to a canonical form, and each window lists the token offsets used by one rule type.
    Unmatched tokens fall back to their word shape (letters, digits and symbols), then to the most frequent tag.
    """

    normalize: Callable[[Column], Column]
    windows: Sequence[Sequence[int]]
    doubt: float = 1.0

    def train(self, sequences: DataFrame, path: str) -> None:
        """Train on equal-length ``tokens`` and ``tags`` arrays, and save the model."""
        weights = lit(
            [1.0] * len(self.windows) + [100 * FALLBACK_WEIGHT, FALLBACK_WEIGHT]
        )
        examples = (
            self._with_contexts(sequences)
            .select(inline(arrays_zip("tags", "contexts")))
            .select(
                col("tags").alias("answer"),
                posexplode("contexts").alias("kind", "context"),
            )
        )
        learn_rules(
            examples.withColumn("trust", weights[col("kind")]), path, self.doubt
        )

    def tag(self, sequences: DataFrame, path: str) -> DataFrame:
        """Add ``tagged``, which pairs each ``token`` in ``tokens`` with the ``tag`` predicted by the saved model."""
        tagged = arrays_zip(col("tokens").alias("token"), col("answers").alias("tag"))
        return apply_rules(sequences, self._with_contexts, path).select(
            *sequences.columns, tagged.alias("tagged")
        )

    def _with_contexts(self, sequences: DataFrame) -> DataFrame:
        def build_contexts(form: Column, index: Column) -> Column:
            features = [
                *(
                    [
                        coalesce(get("forms", index + offset), lit(""))
                        for offset in window
                    ]
                    for window in self.windows
                ),
                [regexp_replace(form, r"\p{L}+", "a")],
                [],
            ]
            return array(
                *(context(kind, *values) for kind, values in enumerate(features))
            )

        normalized = sequences.withColumn(
            "forms", transform("tokens", lambda token: self.normalize(token))
        )
        return normalized.withColumn("contexts", transform("forms", build_contexts))


TITLE_TAGGER = Tagger(
    lambda token: digit_shape(lower(token)), windows=((0,), (-1, 0), (0, 1), (-1, 0, 1))
)


def has_usable_tags() -> Column:
    """Check that a hand-tagged title has one tag per token and no nulls in either array."""
    has_no_nulls = forall(concat("tokens", "tags"), isnotnull)
    return coalesce(
        has_no_nulls & (array_size("tags") == array_size("tokens")), lit(False)
    )


def clean_titles(titles: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved tagger and return each ``title`` with its ``tagged`` tokens and ``clean_name``."""
    tagged = TITLE_TAGGER.tag(
        titles.withColumn("tokens", tokens(col("title"))), model_path
    )
    return tagged.select(
        "title",
        "tagged",
        build_name_from_tagged_tokens(col("tagged")).alias("clean_name"),
    )
