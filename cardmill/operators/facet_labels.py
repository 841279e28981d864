"""Map facet labels from sellers and translated pages to the standard labels used by search filters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from cardmill.functions.text import squeeze
from cardmill.operators.grouping import join_lookup
from cardmill.workspace import materialize


def learn_label_mapping(
    cards: DataFrame, standards: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``n_cards``, the ``standard`` label and the match ``basis`` per ``facet`` and ``label`` of distinct cards.

    ``standards`` maps each facet column to its standard labels. The basis is the first rule that applies:

    - ``exact``: the label is already a standard label;
    - ``spelling``: it differs from one only in case, whitespace or a trailing period;
    - ``items``: among items with this label and an exact or spelling match on another card, more than half have that
      standard label. The most frequent wins, with ties broken by sort order. This finds translations without a
      dictionary;
    - ``none``: there is no match and ``standard`` is null.

    Cards with a null ``item_no`` are counted but excluded from the majority vote.
    """
    label_map = create_map(
        *(expr for facet in standards for expr in (lit(facet), col(facet)))
    )
    observed = cards.select(
        "item_no", explode(label_map).alias("facet", "label")
    ).where(col("label").isNotNull())
    matches = (
        when(col("facet") == facet, _match_standard_label(col("label"), labels))
        for facet, labels in standards.items()
    )
    item_labels = (
        observed.groupBy("facet", "label", "item_no")
        .count()
        .withColumn("spelt", coalesce(*matches))
    )
    item_labels = materialize(item_labels)
    label_counts = item_labels.groupBy("facet", "label", "spelt").agg(
        F.sum("count").alias("n_cards")
    )
    basis = (
        when(col("spelt") == col("label"), "exact")
        .when(col("spelt").isNotNull(), "spelling")
        .when(col("voted").isNotNull(), "items")
        .otherwise("none")
    )
    return label_counts.join(
        _get_majority_labels(item_labels.where(col("item_no").isNotNull())),
        ["facet", "label"],
        "left",
    ).select(
        "facet",
        "label",
        "n_cards",
        coalesce("spelt", "voted").alias("standard"),
        basis.alias("basis"),
    )


def with_standard_labels(
    df: DataFrame, mapping: DataFrame, facets: Sequence[str]
) -> DataFrame:
    """Standardize the labels in the given facet columns. Unmapped labels are left unchanged."""
    for facet in facets:
        replacements = mapping.where(
            (col("facet") == facet) & (col("standard") != col("label"))
        )
        joined = join_lookup(
            df,
            replacements.select("label", "standard").toDF(facet, "_standard"),
            [facet],
            "left",
        )
        df = joined.withColumn(facet, coalesce("_standard", facet)).drop("_standard")
    return df


def _get_majority_labels(item_labels: DataFrame) -> DataFrame:
    """Return the standard label chosen by a majority of items as ``voted``, per facet and unmatched label.

    Each item's matched labels are first aggregated into a set, so items with many labels cause no join fan-out.
    """
    is_matched = col("spelt").isNotNull()
    matched = (
        item_labels.where(is_matched)
        .groupBy("facet", "item_no")
        .agg(collect_set("spelt").alias("standards"))
    )
    candidates = join_lookup(
        item_labels.where(~is_matched), matched, ["facet", "item_no"]
    )
    votes = candidates.select(
        "facet", "label", posexplode("standards").alias("place", "voted")
    )
    vote_counts = votes.groupBy("facet", "label", "voted").agg(
        count("*").alias("n_votes"), count_if(col("place") == 0).alias("n_items")
    )
    top_label = min_by("voted", struct(-col("n_votes"), "voted"))
    return vote_counts.groupBy("facet", "label").agg(
        when(2 * F.max("n_votes") > F.sum("n_items"), top_label).alias("voted")
    )


def _match_standard_label(label: Column, standards: Sequence[str]) -> Column:
    """Return the exact standard label, or else the first match ignoring case, whitespace and a trailing period."""

    def normalize(text: Column) -> Column:
        return regexp_replace(squeeze(lower(text)), r"\.\z", "")

    standard_labels = lit(list(standards)).cast("array<string>")
    normalized_labels = array(
        *(normalize(lit(standard)) for standard in standards)
    ).cast("array<string>")
    normalized_match = get(
        standard_labels,
        array_position(normalized_labels, normalize(label)).cast("int") - 1,
    )
    return when(array_contains(standard_labels, label), label).otherwise(
        normalized_match
    )
