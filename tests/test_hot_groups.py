"""Test skew-handling operators on inputs whose groups span multiple partitions."""

from decimal import Decimal
from fractions import Fraction
from random import Random
from statistics import mean, median, pvariance

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from cardmill.operators.components import connected_components
from cardmill.operators.grouping import describe_values, join_lookup
from cardmill.operators.links import build_link_paths
from cardmill.operators.sequences import (
    preceding_first,
    top_n_per_group,
    preceding_last,
    with_global_row_number,
    build_ordered_groups,
    preceding_sum,
)
from cardmill.operators.trimming import clip_outliers
from cardmill.plans.market import trimmed_typical_price
from tests import brute_force
from tests.support import assert_same_rows, configured, group_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed_rows():
    rng = Random(1)
    group_keys = ["hot"] * 6 + [None, None, "a", "z"]
    return [
        (rng.choice(group_keys), position, rng.choice([None] * 60 + [-3, 0, 8]))
        for position in rng.sample(range(900), 900)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    with configured(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield spark.createDataFrame(skewed_rows, "team string, place int, value int")


def test_preceding_aggregates_span_partitions(skewed, skewed_rows):
    value = col("value")
    groups = build_ordered_groups(skewed, ["team"], ["place"])
    result_df = groups.look_back(
        total=preceding_sum(value),
        first=preceding_first(value),
        last=preceding_last(value),
    ).rows
    expected = []
    for rows in group_rows(skewed_rows, lambda row: row[0]).values():
        for row in rows:
            preceding = [
                other[2]
                for other in sorted(rows)
                if other[1] < row[1] and other[2] is not None
            ]
            expected.append(
                (
                    *row,
                    sum(preceding),
                    *([preceding[0], preceding[-1]] if preceding else [None, None]),
                )
            )
    assert_same_rows(result_df, expected)
    assert (
        groups.sliced.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < len(skewed_rows) / 6
    )


def test_global_row_number_returns_rows_in_sort_order(skewed):
    numbered_rows = (
        with_global_row_number(skewed, [desc("place")], "rank")
        .select("place", "rank")
        .collect()
    )
    assert numbered_rows == [(900 - rank, rank) for rank in range(1, 901)]


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_group_with_and_without_window_group_limit(
    spark, skewed, skewed_rows, threshold
):
    groups = group_rows(skewed_rows, lambda row: row[0]).values()
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        expected = [
            (*row, rank)
            for rows in groups
            for rank, row in enumerate(sorted(rows)[:5], start=1)
        ]
        assert_same_rows(top_n_per_group(skewed, ["team"], ["place"], 5), expected)


def test_skewed_join_key_is_split_despite_adjacent_joins_and_aggregations(spark):
    df = spark.range(60_000, numPartitions=8).select(
        when(col("id") % 2 == 0, 0).otherwise(col("id") % 50).alias("key"), "id"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, spark_conf):
        with_count_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        with_stats_df = join_lookup(
            with_count_df, df.groupBy("key").agg(F.min("id").alias("least")), ["key"]
        )
        totals_df = with_stats_df.groupBy("key").agg(
            F.sum("id"), F.max("count"), F.max("least")
        )
        assert len(totals_df.collect()) == 26
        assert get_executed_plan(totals_df).count("skew=true") == 2


def test_medians_are_exact(spark):
    rng = Random(2)
    values = {
        "one": [5],
        "none": [None, None],
        "two bands": [-7, 10**15, None],
        None: [0, 0, 1, 1],
        "one band": [rng.randrange(100_000, 100_300) for _ in range(400)],
        **{
            f"mixed {n}": [
                rng.choice([None, 3, rng.randrange(-50, 5000)]) for _ in range(n)
            ]
            for n in range(1, 30)
        },
    }
    df = spark.createDataFrame(
        [(key, value) for key in values for value in values[key]],
        "key string, value bigint",
    )
    result_df = describe_values(
        df, ["key"], "value", counts={"n_negative": col("value") < 0}
    )
    expected = []
    for key, group in values.items():
        non_null = [Fraction(value) for value in group if value is not None]
        stats = [
            agg_fn(non_null) if non_null else None
            for agg_fn in (min, max, mean, median)
        ]
        expected.append(
            (
                key,
                len(group),
                len(non_null),
                sum(value < 0 for value in non_null),
                *stats,
            )
        )
    assert_same_rows(result_df, expected)


def reference_sigma_clip(key, prices):
    remaining, n_iterations = [Fraction(price) for price in prices], 0
    while True:
        mean_price, max_squared_deviation = mean(remaining), 9 * pvariance(remaining)
        inliers = [
            price
            for price in remaining
            if (price - mean_price) ** 2 <= max_squared_deviation
        ]
        if len(inliers) == len(remaining):
            return (
                key,
                len(prices),
                len(remaining),
                n_iterations,
                mean_price,
                min(remaining),
                max(remaining),
            )
        remaining, n_iterations = inliers, n_iterations + 1


@pytest.mark.parametrize("band_width", [0.0001, 0.5])
def test_clipping_is_exact_whether_or_not_thresholds_split_bands(spark, band_width):
    rng = Random(3)
    prices = {
        "exactly three deviations": [0] * 9 + [10],
        "just beyond": [0] * 10 + [10],
        "alone": [-5],
        "huge": [10**16 - 1, 1 - 10**16, *range(40)],
        "long tail": [int(rng.lognormvariate(6, 1.2)) for _ in range(300)],
    }
    df = spark.createDataFrame(
        [(key, Decimal(price)) for key in prices for price in prices[key]],
        "cpu string, price decimal(18,2)",
    )
    assert_same_rows(
        clip_outliers(df, "cpu", band_width),
        [reference_sigma_clip(*entry) for entry in prices.items()],
    )


def test_trimmed_typical_price(spark, data_dir):
    offers = [
        offer
        for offer in brute_force.load_latest_offers(data_dir).values()
        if None not in (offer["cpu"], offer["price"])
    ]
    expected = [
        reference_sigma_clip(cpu, [offer["price"] for offer in group])
        for cpu, group in group_rows(offers, lambda offer: offer["cpu"]).items()
    ]
    assert_same_rows(trimmed_typical_price(spark, data_dir), expected)


def test_connected_components_of_path_star_and_cycle_in_small_chunks(spark):
    components = [range(600), range(1000, 1300), range(2000, 2005)]
    edges = (
        [(n, n + 1) for n in components[0][:-1]]
        + [(n, 1000) for n in components[1]]
        + [(n, 2000 + (n + 1) % 5) for n in components[2]]
    )
    Random(4).shuffle(edges)
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_chunk=100
    ).collect()
    actual = group_rows(labels, lambda row: row.component).values()
    assert sorted(sorted(row.node for row in rows) for rows in actual) == [
        list(nodes) for nodes in components
    ]


def test_link_paths_handle_chains_cycles_and_missing_first_page(spark):
    link_graphs = {
        "straight": {n: n + 1 for n in range(1, 41)},
        "every other page": {n: n + 2 for n in range(1, 60)},
        "back into its own middle": {**{n: n + 1 for n in range(1, 20)}, 20: 11},
        "ahead and then behind": {1: 5, 2: 3, 3: 4, 4: 5, 5: 6, 6: 0, 0: 3},
        "to itself": {1: 1, 2: 3},
        "no first page": {2: 3, 3: 2},
    }
    pages, expected = [], []
    for crawl_id, links in enumerate(link_graphs.values()):
        pages += [
            (crawl_id, page_no, page_no, f"/{page_no}", f"/{target}")
            for page_no, target in links.items()
        ]
        path, next_page = [], 1
        while next_page in links and next_page not in path:
            path.append(next_page)
            next_page = links[next_page]
        expected += [
            (
                crawl_id,
                hop,
                page_no,
                page_no,
                page_no == path[-1] and next_page in links,
            )
            for hop, page_no in enumerate(path)
        ]
    pages_df = spark.createDataFrame(
        pages,
        "crawl_id bigint, page_no int, page_id bigint, url string, next_url string",
    )
    assert_same_rows(build_link_paths(pages_df, longest_stretch=8), expected)
