"""Matching jobs for relistings, similar offers, product models, and fields across old and new page layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from cardmill.operators.grouping import describe_values, join_lookup
from cardmill.operators.products import with_models
from cardmill.operators.relistings import group_relistings
from cardmill.operators.selector_repair import learn_selectors
from cardmill.operators.similarity import find_cheaper_alternatives
from cardmill.plans.inputs import read_offers
from cardmill.sources.tables import read_table
from cardmill.workspace import materialize


def relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group offers that a seller relisted under new item numbers, allowing for title edits."""
    return group_relistings(read_table(spark, data_dir, "listing_texts"))


def cheaper_similar_offer(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Match each current offer to a cheaper one with the same condition and a near-duplicate title."""
    offers = read_offers(spark, data_dir, ["name", "price", "condition"]).dropna(
        subset=["price", "condition"]
    )
    return find_cheaper_alternatives(offers, threshold)


def group_product_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a laptop model to each current offer and compare its price with its peers across all sellers.

    An offer's peers are the priced laptops with the same model, CPU, RAM and condition, including itself.
    Accessories keep the model they are compatible with, but have no peers.
    """
    peer_keys = ["model", "is_accessory", "cpu", "ram", "condition"]
    offers = read_offers(
        spark, data_dir, ["name", "seller_name", "condition", "price"], ["cpu", "ram"]
    )
    offers_with_model = materialize(with_models(offers).drop("name"))
    laptops = offers_with_model.where(
        col("model").isNotNull() & ~col("is_accessory") & (col("price") > 0)
    )
    return join_lookup(
        offers_with_model,
        describe_values(laptops, peer_keys, "price"),
        peer_keys,
        "left",
    ).select(
        "item_no",
        "seller_name",
        *peer_keys,
        "price",
        zeroifnull("n_rows").alias("n_peers"),
        col("min").alias("peer_min"),
        col("median").cast("double").alias("peer_median"),
    )


def repair_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a site change, learn replacement selectors for broken fields from items seen under both layouts."""
    return learn_selectors(read_table(spark, data_dir, "listing_pages"))
