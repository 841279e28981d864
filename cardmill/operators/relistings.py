"""Detect offers that were relisted under different item numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cardmill.functions.text import fold
from cardmill.operators.components import connected_components
from cardmill.operators.grouping import join_lookup
from cardmill.operators.offers import with_item_no
from cardmill.workspace import scratch_table


def group_relistings(texts: DataFrame) -> DataFrame:
    """Group items transitively linked by seller and title, returning ``item_no``, ``group_id`` and ``group_size``.

    Items that share a seller and title are linked to their minimum item number rather than pairwise, so the edge
    count is linear in the listing count. Edges are range-partitioned by seller, keeping most components in one task.
    """
    match_key = ["seller_name", "title"]
    distinct_listings = (
        with_item_no(texts).select("item_no", "seller_name", "name").distinct()
    )
    listings = scratch_table(
        distinct_listings.select(
            "item_no", "seller_name", fold(col("name")).alias("title")
        )
    )
    hubs = (
        listings.where(col("seller_name").isNotNull() & (col("title") != ""))
        .groupBy(match_key)
        .agg(F.min("item_no").alias("b"), F.max("item_no").alias("greatest"))
        .where(col("b") != col("greatest"))
    )
    edges = (
        join_lookup(listings, hubs, match_key)
        .withColumnRenamed("item_no", "a")
        .where(col("a") != col("b"))
    )
    members = scratch_table(
        connected_components(edges.repartitionByRange(*match_key, "a"))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    item_groups = join_lookup(members, groups, ["component"]).withColumnRenamed(
        "node", "item_no"
    )
    return (
        listings.select("item_no")
        .distinct()
        .join(item_groups, "item_no", "left")
        .select(
            "item_no",
            coalesce("group_id", "item_no").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
