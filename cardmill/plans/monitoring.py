"""Monitoring reports for crawl runs and extraction quality."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    replace,
    struct,
    unix_date,
    when,
)

from cardmill.functions.listing import item_number
from cardmill.functions.money import DOLLAR_PATTERN, MONEY_TYPE, dollar_price
from cardmill.functions.text import all_matches, digit_shape, first_match
from cardmill.functions.times import MICROS_PER_SECOND, epoch_micros
from cardmill.operators.grouping import describe_values, join_lookup
from cardmill.operators.offers import deduplicate_cards, with_item_no
from cardmill.operators.pagination import (
    HAS_NEXT,
    compute_crawl_progress,
    get_latest_fetches,
)
from cardmill.operators.parsing import (
    CARD_SELECTOR,
    inner_elements,
    is_visible,
    match_count,
    parse_pages,
)
from cardmill.operators.records import SELECTORS
from cardmill.operators.runs import RUN_ORDER
from cardmill.operators.sequences import (
    preceding_last,
    build_ordered_groups,
    preceding_sum,
)
from cardmill.plans.inputs import read_fetches
from cardmill.sources.schemas import CARD_KEY
from cardmill.sources.tables import read_table
from cardmill.workspace import materialize

BASELINE_DAYS = 7


def crawl_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress and stop reason of every run that saved pages."""
    fetches = read_fetches(spark, data_dir)
    pages = materialize(
        get_latest_fetches(
            parse_pages(fetches, {**HAS_NEXT, "n_cards": match_count(CARD_SELECTOR)})
        )
    )
    runs = compute_crawl_progress(pages).join(
        read_table(spark, data_dir, "crawls").select("crawl_id", "page_limit"),
        "crawl_id",
    )
    n_reached = col("n_reached")
    page_no = col("page_no")
    progress = runs.withColumn(
        "n_reached", greatest(least("reached", "page_limit"), lit(0)).cast("long")
    )
    totals = (
        join_lookup(pages, progress, ["crawl_id"])
        .groupBy("crawl_id", "n_reached", "page_limit", "finished")
        .agg(
            count("*").alias("n_saved"),
            F.sum(
                when(page_no.between(1, n_reached), col("n_cards")).otherwise(0)
            ).alias("n_cards"),
            F.max(when(page_no == n_reached, col("n_cards"))).alias("n_last_cards"),
        )
    )
    reason = (
        when(n_reached >= col("page_limit"), "limit")
        .when(n_reached == 0, "no_first_page")
        .when(~col("finished"), "timeout")
        .when(col("n_last_cards") == 0, "empty_page")
        .otherwise("end")
    )
    return totals.select(
        "crawl_id", "n_saved", "n_reached", "n_cards", reason.alias("reason")
    )


def selector_health_daily(
    spark: SparkSession, data_dir: str, tolerance: float = 0.15
) -> DataFrame:
    """Compute each field's daily miss rate and alert when it exceeds the prior week's by more than ``tolerance``."""
    extractors = {
        f"n_{field}": match_count(selector) for field, selector in SELECTORS.items()
    }
    extractors |= {
        f"shows_{field}": is_visible(selector) for field, selector in SELECTORS.items()
    }
    fetches = read_table(spark, data_dir, "listing_pages")
    parsed = parse_pages(
        fetches.select(col("fetched_at").cast("date").alias("day"), "html"),
        per_card=extractors,
    )
    field_aggs = (
        struct(
            lit(field).alias("field"),
            count("*").alias("n_cards"),
            count_if(col(f"n_{field}") == 0).alias("n_missing"),
            count_if((col(f"n_{field}") > 0) & ~col(f"shows_{field}")).alias(
                "n_hidden"
            ),
        )
        for field in SELECTORS
    )
    daily_counts = (
        parsed.select("day", inline("cards"))
        .groupBy("day")
        .agg(array(*field_aggs).alias("fields"))
    )

    baseline_window = (
        Window.partitionBy("field")
        .orderBy(unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    with_baseline = daily_counts.select("day", inline("fields")).withColumns(
        {
            "usual_cards": F.sum("n_cards").over(baseline_window),
            "usual_missing": F.sum("n_missing").over(baseline_window),
        }
    )
    # Cross-multiply integers to avoid rounding errors, so an increase of exactly the tolerance never alerts.
    threshold = Fraction(str(tolerance))
    n_cards, n_missing, baseline_cards, baseline_missing = (
        col(col_name).cast("decimal(18,0)")
        for col_name in ("n_cards", "n_missing", "usual_cards", "usual_missing")
    )
    scaled_increase = n_missing * baseline_cards - baseline_missing * n_cards
    alert = (
        scaled_increase * threshold.denominator
        > n_cards * baseline_cards * threshold.numerator
    )
    return with_baseline.withColumns(
        {
            "miss_rate": col("n_missing") / col("n_cards"),
            "usual_rate": col("usual_missing") / col("usual_cards"),
            "alert": coalesce(alert, lit(False)),
        }
    ).drop("usual_cards", "usual_missing")


def card_class_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the CSS classes inside cards: when each was seen and how often its elements contain a dollar amount."""
    fetches = read_table(spark, data_dir, "listing_pages").select(
        "page_id", "fetched_at", "html"
    )
    parsed = parse_pages(
        fetches, {"elements": inner_elements("classes", "text", within=CARD_SELECTOR)}
    )
    classes = array_distinct(all_matches(col("classes"), r"(?U)\S+"))
    return (
        parsed.select("page_id", "fetched_at", inline("elements"))
        .withColumn("class_name", explode(classes))
        .groupBy("page_id", "fetched_at", "class_name")
        .agg(
            count("*").alias("n_elements"),
            count_if(col("text").rlike(r"\$[0-9]")).alias("n_with_dollars"),
        )
        .groupBy("class_name")
        .agg(
            F.sum("n_elements").alias("n_elements"),
            count("*").alias("n_pages"),
            F.sum("n_with_dollars").alias("n_with_dollars"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
        )
    )


def price_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile price formats and report where regex extraction misses or disagrees with the cleaned price."""
    price_text = col("price")
    cards = deduplicate_cards(
        read_table(spark, data_dir, "listing_texts").where(price_text.isNotNull()),
        "price",
    )
    prices = cards.groupBy("price").agg(count("*").alias("n_cards"))
    prices = prices.withColumns(
        {
            "matched": first_match(price_text, DOLLAR_PATTERN),
            "cleaned": dollar_price(price_text),
        }
    )
    is_matched = col("matched").isNotNull()
    is_cleaned = col("cleaned").isNotNull()
    values_differ = (
        ~replace("matched", lit("$")).try_cast(MONEY_TYPE).eqNullSafe(col("cleaned"))
    )
    count_conditions = {
        "n_cards": lit(True),
        "n_matched": is_matched,
        "n_cleaned": is_cleaned,
        "n_distorted": is_matched & is_cleaned & values_differ,
    }
    return prices.groupBy(digit_shape(price_text).alias("shape")).agg(
        *(
            F.sum(when(condition, col("n_cards")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.min(price_text).alias("example"),
    )


def repeated_items_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate items within each run, as caused by shifting results and promotions."""
    has_item_no = col("item_no").isNotNull()
    return (
        read_table(spark, data_dir, "listing_texts")
        .groupBy(*CARD_KEY, item_number(col("url")).alias("item_no"))
        .agg(count("*").alias("n_rows"))
        .groupBy("crawl_id", "item_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_cards"),
            (F.min("page_no") < F.max("page_no")).alias("across_pages"),
        )
        .groupBy("crawl_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_cards").alias("n_cards"),
            F.sum(when(has_item_no, 0).otherwise(col("n_cards"))).alias("n_unlinked"),
            count("item_no").alias("n_items"),
            count_if(has_item_no & (col("n_cards") > 1)).alias("n_repeated"),
            count_if(has_item_no & col("across_pages")).alias("n_across_pages"),
        )
    )


def crawl_pacing_audit(
    spark: SparkSession, data_dir: str, min_delay_seconds: float = 2
) -> DataFrame:
    """Check each run against the minimum delay between requests and compute its peak requests per minute.

    Each request emits a +1 event at its fetch time and a -1 event a minute later, so the peak rate is the maximum
    of a running sum. A single ordered pass computes both that sum and the gaps between requests.
    """
    fetched_micros = epoch_micros(col("fetched_at"))
    deltas = array(
        struct(fetched_micros.alias("at"), lit(1).alias("step")),
        struct(
            (fetched_micros + 60 * MICROS_PER_SECOND).alias("at"), lit(-1).alias("step")
        ),
    )
    events = read_table(spark, data_dir, "listing_pages").select(
        "crawl_id", "page_id", inline(deltas)
    )
    is_request = col("step") == 1
    timeline = build_ordered_groups(
        events, ["crawl_id"], ["at", "step", "page_id"]
    ).look_back(
        previous=preceding_last(when(is_request, col("at"))),
        in_minute=preceding_sum(col("step")),
    )
    requests = timeline.rows.where(is_request).withColumn(
        "gap", col("at") - col("previous")
    )
    stats = describe_values(
        requests,
        ["crawl_id"],
        "gap",
        counts={"n_hasty": col("gap") < min_delay_seconds * MICROS_PER_SECOND},
        peaks={"busiest_minute": col("in_minute") + 1},
    )
    median_gap = (col("median").cast("double") / MICROS_PER_SECOND).alias("median_gap")
    return stats.select(
        "crawl_id",
        col("n_rows").alias("n_fetches"),
        "n_hasty",
        median_gap,
        "busiest_minute",
    )


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the previous run of the same search to find added, removed and repriced items."""
    texts = read_table(spark, data_dir, "listing_texts")
    search_key = ["account_id", "search_query", "country"]
    runs = (
        read_table(spark, data_dir, "crawls")
        .select(*search_key, *RUN_ORDER)
        .join(texts.select("crawl_id").distinct(), "crawl_id")
    )
    run_pairs = (
        build_ordered_groups(runs, search_key, RUN_ORDER)
        .look_back(previous_id=preceding_last(col("crawl_id")))
        .rows
    )
    # A run takes part in two comparisons: as the new side of its own, and as the old side of its successor's.
    pair_lookup = run_pairs.where(col("previous_id").isNotNull()).select(
        "crawl_id",
        "previous_id",
        explode(array("crawl_id", "previous_id")).alias("seen_in"),
    )
    prices = with_item_no(texts).select(
        col("crawl_id").alias("seen_in"),
        "item_no",
        dollar_price(col("price")).alias("price"),
    )
    is_current_run = col("seen_in") == col("crawl_id")
    compared = (
        join_lookup(prices.distinct(), pair_lookup, ["seen_in"])
        .groupBy("crawl_id", "item_no", "previous_id")
        .agg(
            bool_and(is_current_run).alias("only_new"),
            bool_and(~is_current_run).alias("only_old"),
            F.min(when(~is_current_run, col("price"))).alias("old_price"),
            F.min(when(is_current_run, col("price"))).alias("new_price"),
        )
    )
    change_type = (
        when(col("only_new"), "new")
        .when(col("only_old"), "gone")
        .when(col("old_price") != col("new_price"), "repriced")
    )
    changes = compared.select(
        "crawl_id",
        "item_no",
        "previous_id",
        change_type.alias("change"),
        "old_price",
        "new_price",
    )
    return changes.where(col("change").isNotNull())
