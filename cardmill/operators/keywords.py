"""Match keyword queries against titles in bulk without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    format_string,
    least,
    lit,
    min_by,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cardmill.functions.text import terms
from cardmill.operators.grouping import join_lookup
from cardmill.workspace import materialize

_NGRAM_SIZE = 8


def match_queries(queries: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the number of matching offers, the lowest ``price`` and the cheapest item per distinct ``search_query``.

    An offer matches if its ``name`` contains every query term.
    """
    parsed_queries = (
        queries.select("search_query")
        .distinct()
        .withColumn("wanted", terms(col("search_query")))
    )
    titles = materialize(
        offers.select("item_no", "price", terms(col("name")).alias("pieces"))
    )
    term_matches = match_terms_to_tokens(
        parsed_queries.select(explode("wanted").alias("term")).distinct(),
        titles.select(explode("pieces").alias("piece")).distinct(),
    )
    tokens = titles.select("item_no", "price", explode_outer("pieces").alias("piece"))
    by_offer = join_lookup(tokens, term_matches, ["piece"], "left").groupBy(
        "item_no", "price"
    )
    return (
        aggregate_query_matches(
            parsed_queries,
            by_offer.agg(sort_array(collect_set("term")).alias("held")),
            "price",
        )
        .unionByName(
            parsed_queries.select("search_query", lit(0).alias("n_items")),
            allowMissingColumns=True,
        )
        .groupBy("search_query")
        .agg(*match_rollup_aggs())
        .select(
            "search_query",
            "n_items",
            col("cheapest.price").alias("min_price"),
            col("cheapest.item_no").alias("cheapest_item"),
        )
    )


def aggregate_query_matches(
    queries: DataFrame,
    offers: DataFrame,
    amount_column: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Join each distinct query to partial aggregates of the offers whose ``held`` terms cover its ``wanted`` terms.

    Each partial aggregate has the ``group_by`` columns, ``n_items``, and ``cheapest``, a struct of the minimum
    ``amount_column`` and its ``item_no``. Combine them per query with ``match_rollup_aggs``. Offers with the same
    terms match the same queries, so they are pre-aggregated by term set, and each query is compared only with the
    sets that contain its rarest term. Queries without terms join on the empty term, which indexes the overall totals.
    """
    cheapest = F.min(
        when(col(amount_column).isNotNull(), struct(amount_column, "item_no"))
    ).alias("cheapest")
    term_set_stats = materialize(
        offers.groupBy("held", *group_by).agg(count("*").alias("n_items"), cheapest)
    )
    totals = term_set_stats.groupBy(*group_by).agg(
        array(lit("")).alias("held"), *match_rollup_aggs()
    )
    postings = term_set_stats.unionByName(totals).withColumn("term", explode("held"))
    frequencies = postings.groupBy("term").agg(count("*").alias("n_profiles"))
    query_terms = queries.withColumn("term", explode_outer("wanted")).fillna(
        {"term": ""}
    )
    keyed_queries = (
        join_lookup(query_terms, frequencies, ["term"], "left")
        .groupBy(queries.columns)
        .agg(min_by("term", struct(zeroifnull("n_profiles"), "term")).alias("anchor"))
    )
    join_condition = (col("anchor") == col("term")) & (
        size(array_except("wanted", "held")) == 0
    )
    # The queries are so small that Spark would coalesce them into one partition, though each may join most term sets.
    repartitioned = keyed_queries.repartition(
        queries.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.join(postings, join_condition).select(
        *queries.columns, *group_by, "n_items", "cheapest"
    )


def match_rollup_aggs() -> list[Column]:
    """Return the aggregate expressions that roll up the output of ``aggregate_query_matches``."""
    return [F.sum("n_items").alias("n_items"), F.min("cheapest").alias("cheapest")]


def match_terms_to_tokens(query_terms: DataFrame, tokens: DataFrame) -> DataFrame:
    """Pair each title token (``piece``) with every ``term`` it contains.

    Terms contain no whitespace, so a match cannot span tokens. The two vocabularies are joined on character
    n-grams. A short term is its own join key, while a long term uses the n-gram shared with the fewest other
    terms, so a key rarely maps to more than one term.
    """
    length = least(F.length("term"), lit(_NGRAM_SIZE))
    lengths = [row[0] for row in query_terms.select(length).distinct().collect()] or [
        _NGRAM_SIZE
    ]
    term_ngrams = query_terms.withColumn(
        "gram", explode(array_distinct(char_ngrams(col("term"), length)))
    )
    ngram_counts = join_lookup(
        term_ngrams, term_ngrams.groupBy("gram").count(), ["gram"]
    )
    term_keys = ngram_counts.groupBy("term").agg(
        min_by("gram", struct("count", "gram")).alias("gram")
    )
    all_ngrams = concat(*(char_ngrams(col("piece"), lit(length)) for length in lengths))
    token_ngrams = tokens.withColumn("gram", explode(array_distinct(all_ngrams)))
    return (
        join_lookup(token_ngrams, term_keys, ["gram"])
        .where(col("piece").contains(col("term")))
        .select("piece", "term")
    )


def char_ngrams(text: Column, length: Column) -> Column:
    """Return all character n-grams of the given ``length``, from left to right."""
    return regexp_extract_all(text, format_string("(?s)(?=(.{%d})).", length), 1)
