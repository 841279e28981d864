"""Approximate aggregates over the full card history, where an estimate is sufficient and much cheaper to compute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
)

from cardmill.functions.listing import item_number
from cardmill.functions.money import MONEY_TYPE, dollar_price
from cardmill.functions.text import MISSING, fold, phrases, normalize_text
from cardmill.functions.times import week_start
from cardmill.operators.grouping import join_lookup
from cardmill.operators.offers import deduplicate_cards, with_item_no
from cardmill.operators.overlap import find_overlapping_sets
from cardmill.sources.tables import read_table, write_table
from cardmill.workspace import get_output_dir, scratch_table

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# A daily sketch takes at most 32 KB, for a standard error of 0.6%.
DAILY_SKETCH_BITS = 15


def approx_rolling_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_days: int = 7
) -> DataFrame:
    """Write daily HyperLogLog sketches of items and sellers, and estimate rolling distinct counts over ``n_days``."""
    daily = read_table(spark, data_dir, "listing_texts").groupBy(
        col("seen_at").cast("date").alias("day")
    )
    sketches = daily.agg(
        hll_sketch_agg(item_number(col("url")), DAILY_SKETCH_BITS).alias("items"),
        # Sketches ignore empty strings, so add a prefix to count empty seller names too.
        hll_sketch_agg(concat(lit("@"), "seller_name"), DAILY_SKETCH_BITS).alias(
            "sellers"
        ),
    )
    return estimate_rolling_counts(
        write_table(sketches, f"{get_output_dir(spark, out_dir, 'market-size')}/daily"),
        n_days,
    )


def estimate_rolling_counts(daily_sketches: DataFrame, n_days: int) -> DataFrame:
    """Estimate distinct items and sellers over the ``n_days`` window ending on each day that has a sketch."""
    windows = daily_sketches.withColumn(
        "end", explode(sequence("day", date_add("day", n_days - 1)))
    )
    counts = windows.groupBy("end").agg(
        F.max("day").alias("day"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"n_{name}")
            for name in ("items", "sellers")
        ),
    )
    return counts.where(col("day") == col("end")).drop("end")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly price percentiles per condition. Each estimate is an observed price."""
    cards = deduplicate_cards(
        read_table(spark, data_dir, "listing_texts"),
        week_start(col("seen_at")).alias("week"),
        coalesce("condition", lit(MISSING)).alias("condition"),
        dollar_price(col("price")).alias("price"),
    )
    quantiles = percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    ).alias("quantiles")
    weekly_stats = cards.groupBy("week", "condition").agg(
        count("price").alias("n_cards"), quantiles
    )
    quantile_cols = (
        col("quantiles")[i].cast(MONEY_TYPE).alias(name)
        for i, name in enumerate(QUANTILES)
    )
    return weekly_stats.where(col("n_cards") > 0).select(
        "week", "condition", "n_cards", *quantile_cols
    )


def approx_title_phrases(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find the bigrams that account for at least ``min_share`` of all bigram occurrences in displayed titles.

    Titles repeat across crawls, so each distinct title is tokenized once and weighted by its card count. Exact
    counting then costs no more than a sketch would.
    """
    titles = (
        deduplicate_cards(read_table(spark, data_dir, "listing_texts"), "name")
        .groupBy("name")
        .count()
    )
    bigrams = titles.select(
        explode(phrases(normalize_text(col("name")))).alias("phrase"), "count"
    )
    counts = scratch_table(
        bigrams.groupBy("phrase").agg(F.sum("count").alias("n_uses"))
    )
    return counts.where(
        col("n_uses") >= min_share * counts.select(F.sum("n_uses")).scalar()
    )


def approx_search_overlap(
    spark: SparkSession, data_dir: str, threshold: float = 0.1
) -> DataFrame:
    """Estimate which keyword searches return overlapping items, so that redundant crawls can be dropped."""
    normalized_query = fold(coalesce("search_query", lit(""))).alias("search")
    searches = read_table(spark, data_dir, "crawls").select(
        "crawl_id", normalized_query
    )
    crawl_items = with_item_no(read_table(spark, data_dir, "listing_texts")).select(
        "crawl_id", "item_no"
    )
    search_items = join_lookup(crawl_items.distinct(), searches, ["crawl_id"])
    return find_overlapping_sets(search_items, "search", "item_no", threshold)
