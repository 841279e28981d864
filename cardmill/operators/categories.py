"""Build and query a category tree, numbered in preorder so that each subtree is a contiguous range."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, explode, floor, lit, size, transform

from cardmill.operators.grouping import join_lookup
from cardmill.operators.sequences import with_global_row_number
from cardmill.workspace import materialize

MAX_RANGES = 64
NODE_SCHEMA = (
    "category_path array<string>, name string, category_no bigint, last_no bigint"
)


def build_category_tree(pages: DataFrame) -> DataFrame:
    """Return one row per node with its ``category_path``, ``name``, ``category_no`` and its subtree's ``last_no``.

    Every non-empty prefix of a page's path is a node. Sorting the paths gives depth-first order, so a single sort
    numbers the nodes regardless of tree depth. Null names are treated as regular nodes.
    """
    nodes = (
        pages.select("category_path")
        .distinct()
        .select(_explode_path_prefixes())
        .distinct()
    )
    numbered = with_global_row_number(nodes, ["category_path"], "category_no")
    subtrees = numbered.select(_explode_path_prefixes(), "category_no").groupBy(
        "category_path"
    )
    ranges = subtrees.agg(
        F.min("category_no").alias("category_no"), F.max("category_no").alias("last_no")
    )
    return ranges.select(
        "category_path",
        element_at("category_path", -1).alias("name"),
        "category_no",
        "last_no",
    )


def new_branches(tree: DataFrame, pages: DataFrame) -> DataFrame | None:
    """Return the nodes to append to ``tree`` so that it covers every path in ``pages``, or None if it already does.

    Existing numbers never change. ``build_category_tree`` turns the new paths into a separate tree, numbered after the
    existing nodes, that repeats their known ancestors. A subtree therefore has one range per update that added to it.
    """
    paths = pages.select("category_path").where(size("category_path") > 0).distinct()
    new_paths = materialize(paths.join(tree, "category_path", "left_anti"))
    if new_paths.isEmpty():
        return None
    n_nodes = tree.count()
    return build_category_tree(new_paths).withColumns(
        {name: col(name) + n_nodes for name in ("category_no", "last_no")}
    )


def with_category_no(pages: DataFrame, tree: DataFrame) -> DataFrame:
    """Add the first ``category_no`` assigned to each page's path, or null if the path is null or empty."""
    category_lookup = tree.groupBy("category_path").agg(
        F.min("category_no").alias("category_no")
    )
    return join_lookup(pages, category_lookup, ["category_path"], "left")


def in_subtrees(tree: DataFrame, name: str, max_ranges: int = MAX_RANGES) -> Column:
    """Build a ``category_no`` predicate for Parquet pushdown that covers the subtree of every node named ``name``.

    The predicate has at most ``max_ranges`` ranges. Subtrees that start close together are merged into one range that
    also covers the gaps between them, so filter the result with ``in_category`` to remove false positives.
    """
    n_nodes = tree.select(F.max("last_no")).scalar()
    bucket = floor((col("category_no") - 1) * max_ranges / n_nodes).alias("stretch")
    matching_nodes = tree.where(col("name") == name).select(
        bucket, "category_no", "last_no"
    )
    ranges = sorted(
        matching_nodes.groupBy("stretch")
        .agg(F.min("category_no"), F.max("last_no"))
        .collect()
    )
    return reduce(
        or_,
        (col("category_no").between(first, last) for _, first, last in ranges),
        lit(False),
    )


def _explode_path_prefixes() -> Column:
    """Explode ``category_path`` into one row per non-empty prefix, including the full path."""
    prefixes = transform(
        "category_path", lambda _, level: F.slice("category_path", 1, level + 1)
    )
    return explode(prefixes).alias("category_path")
