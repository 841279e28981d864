"""Market analytics jobs: typical prices, underpriced listings, sellers, auctions, shipping and price trends."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    element_at,
    exp,
    explode,
    lag,
    least,
    lit,
    log,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from cardmill.functions.listing import item_number, label_gb
from cardmill.functions.money import dollar_price
from cardmill.functions.times import UNIT_SECONDS, add_seconds, week_start
from cardmill.operators.grouping import describe_values, join_lookup, get_latest_by_key
from cardmill.operators.offers import deduplicate_cards, with_amounts, with_item_no
from cardmill.operators.pagination import get_latest_fetches
from cardmill.operators.parsing import parse_pages
from cardmill.operators.records import get_fields_by_name, build_visible_extractors
from cardmill.operators.runs import with_defaults
from cardmill.operators.search import matches_facets
from cardmill.operators.sequences import top_n_per_group
from cardmill.operators.trimming import clip_outliers
from cardmill.options import CONDITIONS, DEFAULTS
from cardmill.plans.inputs import read_fetches, read_offers
from cardmill.sources.schemas import FETCH_ORDER, PAGE_KEY, TIME_ORDER
from cardmill.sources.tables import read_table
from cardmill.workspace import materialize, scratch_table

CONFIGURATION = ("cpu", "ram", "condition")


def _read_offers_with_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current offers, dropping rows with a null in the price or any configuration column."""
    offers = read_offers(spark, data_dir, ["price", "condition"], ["cpu", "ram"])
    return offers.select("item_no", "price", *CONFIGURATION).dropna()


def price_by_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current prices by CPU, RAM and condition, with subtotals marked ``ALL``."""
    offers = _read_offers_with_configuration(spark, data_dir)
    offers_by_level = offers.withColumn(
        "level", explode(sequence(lit(0), lit(len(CONFIGURATION))))
    )
    rollup_cols = {
        col_name: when(col("level") > i, col(col_name)).otherwise("ALL")
        for i, col_name in enumerate(CONFIGURATION)
    }
    return describe_values(
        offers_by_level.withColumns(rollup_cols), ["level", *CONFIGURATION], "price"
    ).select(
        "level",
        *CONFIGURATION,
        col("n_rows").alias("n_items"),
        col("min").alias("min_price"),
        col("max").alias("max_price"),
        col("mean").alias("mean_price"),
        col("median").cast("double").alias("median_price"),
    )


def cheapest_per_configuration(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return the ``n`` cheapest offers in working condition, including shipping, per CPU, RAM and screen size."""
    spec_cols = ["cpu", "ram", "screen_size"]
    offers = read_offers(
        spark, data_dir, ["name", "condition", "price", "shipping_cost"], spec_cols
    )
    eligible = offers.where(col("condition").isin(*CONDITIONS)).dropna(
        subset=[*spec_cols, "total"]
    )
    return top_n_per_group(eligible, spec_cols, ["total", "item_no"], n).select(
        *spec_cols, "rank", "item_no", "name", "total"
    )


def underpriced_listings(
    spark: SparkSession, data_dir: str, below: float = 0.7, min_peers: int = 3
) -> DataFrame:
    """Find current offers priced under ``below`` times the median for the same CPU, RAM and condition."""
    priced_offers = materialize(
        _read_offers_with_configuration(spark, data_dir).where(col("price") > 0)
    )
    peer_stats = describe_values(priced_offers, CONFIGURATION, "price").where(
        col("n_rows") >= min_peers
    )
    threshold = Fraction(str(below))
    median = col("median").cast("double")
    return (
        join_lookup(priced_offers, peer_stats, CONFIGURATION)
        .where(
            col("price") * threshold.denominator < col("median") * threshold.numerator
        )
        .select(
            "item_no",
            "price",
            col("n_rows").alias("n_peers"),
            median.alias("peer_median"),
            (1 - col("price").cast("double") / median).alias("discount"),
        )
    )


def best_value_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto frontier of current offers over total cost, RAM and condition for each CPU.

    An offer is on the frontier if it is among the cheapest in its (CPU, RAM, condition) group and every better group
    costs more. A running minimum over at most about a thousand groups checks this without comparing offers pairwise.
    """
    facet_filter = matches_facets(
        {facet: DEFAULTS.facets[facet] for facet in CONFIGURATION}
    )
    offers = materialize(
        read_offers(
            spark, data_dir, ["condition", "price", "shipping_cost"], ["cpu", "ram"]
        )
        .where(facet_filter & col("total").isNotNull())
        .select(
            "item_no", "cpu", label_gb(col("ram")).alias("ram_gb"), "condition", "total"
        )
    )
    group_cols = ["cpu", "ram_gb", "condition"]
    condition_rank = array_position(lit(list(CONDITIONS)), col("condition"))
    better_condition_window = (
        Window.partitionBy("cpu", "ram_gb")
        .orderBy(condition_rank)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    more_ram_window = (
        Window.partitionBy("cpu")
        .orderBy("ram_gb")
        .rangeBetween(1, Window.unboundedFollowing)
    )
    more_ram_min_totals = [
        F.min(when(condition_rank <= rank, col("total"))).over(more_ram_window)
        for rank in range(1, len(CONDITIONS) + 1)
    ]
    min_totals = offers.groupBy(group_cols).agg(F.min("total").alias("total"))
    candidates = min_totals.withColumn(
        "rival", element_at(array(*more_ram_min_totals), condition_rank.cast("int"))
    )
    candidates = candidates.withColumn(
        "rival", least("rival", F.min("total").over(better_condition_window))
    )
    frontier = candidates.where(col("rival").isNull() | (col("total") < col("rival")))
    return offers.join(broadcast(frontier), [*group_cols, "total"], "left_semi").select(
        offers.columns
    )


def seller_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's card count and share, distinct items, median price, free shipping rate and top condition."""
    texts = with_amounts(
        read_table(spark, data_dir, "listing_texts").where(
            col("seller_name").isNotNull()
        )
    )
    item_no = item_number(col("url")).alias("item_no")
    cards = scratch_table(
        deduplicate_cards(
            texts, "seller_name", item_no, "price", "shipping_cost", "condition"
        )
    )
    price_stats = describe_values(
        cards, ["seller_name"], "price", counts={"n_free": col("shipping_cost") == 0}
    )
    frequency_order = when(
        col("condition").isNotNull(), struct(-col("count"), "condition")
    )
    item_stats = (
        cards.groupingSets(
            [["seller_name", "item_no"], ["seller_name", "condition"]],
            "seller_name",
            "item_no",
            "condition",
        )
        .count()
        .groupBy("seller_name")
        .agg(
            count("item_no").alias("n_items"),
            min_by("condition", frequency_order).alias("top_condition"),
        )
    )
    return price_stats.join(item_stats, "seller_name").select(
        "seller_name",
        col("n_rows").alias("n_cards"),
        (col("n_rows") / cards.select(count("*")).scalar()).alias("card_share"),
        "n_items",
        col("median").cast("double").alias("median_price"),
        (col("n_free") / col("n_rows")).alias("free_share"),
        "top_condition",
    )


def auction_last_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each auction's final price from the last price observed before it ended."""
    auctions = read_table(spark, data_dir, "listing_texts").where(
        col("time_left").isNotNull()
    )
    cards = deduplicate_cards(
        with_amounts(with_item_no(auctions)),
        "item_no",
        "seen_at",
        "price",
        "seconds_left",
    )
    bids = cards.where((col("price") > 0) & col("seconds_left").isNotNull())
    first_price = min_by("price", struct(*TIME_ORDER)).alias("first_price")
    return get_latest_by_key(
        bids, ["item_no"], TIME_ORDER, count("*").alias("n_cards"), first_price
    ).select(
        "item_no",
        "n_cards",
        "first_price",
        col("price").alias("last_price"),
        (col("price").cast("double") / col("first_price").cast("double")).alias(
            "growth"
        ),
        add_seconds(col("seen_at"), col("seconds_left")).alias("ends_at"),
        (col("seconds_left") <= UNIT_SECONDS["d"]).alias("seen_near_end"),
    )


def shipping_by_destination(
    spark: SparkSession, data_dir: str, home: str = DEFAULTS.country
) -> DataFrame:
    """Compare shipping costs across destinations, including the surcharge over ``home`` on the same items."""
    texts = with_amounts(read_table(spark, data_dir, "listing_texts"))
    cards = deduplicate_cards(
        texts, item_number(col("url")).alias("item_no"), "shipping_cost"
    )
    countries = with_defaults(
        read_table(spark, data_dir, "crawls").select("crawl_id", "country")
    )
    shipping_cost = col("shipping_cost")
    aggs = {
        "n_cards": count("*"),
        "n_free": count_if(shipping_cost == 0),
        "n_unknown": count_if(shipping_cost.isNull()),
        "n_paid": count_if(shipping_cost > 0),
        "paid": F.sum(shipping_cost),
    }
    item_stats = materialize(
        join_lookup(cards, countries, ["crawl_id"])
        .groupBy("item_no", "country")
        .agg(
            F.min(shipping_cost).alias("lowest"),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
    )
    home_costs = item_stats.where(col("country") == home).select(
        "item_no", col("lowest").alias("at_home")
    )
    surcharge = col("lowest") - col("at_home")
    return (
        item_stats.join(home_costs, "item_no", "left")
        .groupBy("country")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_cards", "n_free", "n_unknown")),
            try_divide(F.sum("paid").cast("double"), F.sum("n_paid")).alias(
                "mean_paid"
            ),
            count(surcharge).alias("n_compared"),
            try_divide(F.sum(surcharge).cast("double"), count(surcharge)).alias(
                "mean_surcharge"
            ),
        )
    )


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained weekly index of fixed prices, matching items across weeks to control for product mix.

    Both windows hold at most one row per week in each partition, so their size is bounded by the number of weeks.
    """
    fixed_price_cards = read_table(spark, data_dir, "listing_texts").where(
        col("time_left").isNull()
    )
    observations = with_amounts(with_item_no(fixed_price_cards)).where(col("price") > 0)
    weekly_prices = observations.select(
        "item_no", week_start(col("seen_at")).alias("week"), *TIME_ORDER, "price"
    )
    item_window = Window.partitionBy("item_no").orderBy("week")
    has_previous_week = lag("week").over(item_window) == date_sub("week", 7)
    log_change = when(
        has_previous_week, log("price") - log(lag("price").over(item_window))
    )
    weekly_stats = (
        get_latest_by_key(weekly_prices, ["item_no", "week"], TIME_ORDER)
        .withColumn("log_change", log_change)
        .groupBy("week")
        .agg(
            count("*").alias("n_items"),
            count("log_change").alias("n_matched"),
            avg("log_change").alias("log_ratio"),
        )
    )
    price_index = 100 * exp(F.sum(zeroifnull("log_ratio")).over(Window.orderBy("week")))
    return weekly_stats.select(
        "week",
        "n_items",
        "n_matched",
        exp("log_ratio").alias("ratio"),
        price_index.alias("price_index"),
    )


def category_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up page, card and price metrics along the category hierarchy, using each page's latest fetch."""
    fetches = read_fetches(spark, data_dir, "category_path")
    parsed = parse_pages(
        fetches, per_card=build_visible_extractors(get_fields_by_name("price"))
    )
    with_prices = parsed.withColumn(
        "prices", array_compact(transform("cards.price", dollar_price))
    )
    fetch_stats = with_prices.select(
        *PAGE_KEY,
        *FETCH_ORDER,
        "category_path",
        size("cards").alias("n_cards"),
        size("prices").alias("n_priced"),
        array_min("prices").alias("min_price"),
        aggregate(
            "prices", lit(0.0), lambda total, price: total + price.cast("double")
        ).alias("total"),
    )
    depth = col("place") + 1
    return (
        get_latest_fetches(fetch_stats)
        .select("*", posexplode("category_path").alias("place", "category"))
        .groupBy(
            depth.alias("depth"),
            array_join(F.slice("category_path", 1, depth), " > ", "").alias("path"),
        )
        .agg(
            count("*").alias("n_pages"),
            F.sum("n_cards").alias("n_cards"),
            F.sum("n_priced").alias("n_priced"),
            F.min("min_price").alias("min_price"),
            try_divide(F.sum("total"), F.sum("n_priced")).alias("mean_price"),
        )
    )


def trimmed_typical_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical price per CPU by iteratively removing outliers until none remain."""
    return clip_outliers(
        read_offers(spark, data_dir, ["price"], ["cpu"])
        .select("cpu", "price")
        .dropna(),
        "cpu",
    )
