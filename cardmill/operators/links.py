"""Reconstruct each crawl's path by following next-page links, handling skipped pages and cycles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lag, lit, when

from cardmill.operators.grouping import join_lookup
from cardmill.sources.schemas import PAGE_KEY
from cardmill.workspace import ScratchTable, materialize

_SEGMENT_KEY = ["crawl_id", "head"]


def build_link_paths(pages: DataFrame, longest_stretch: int = 65_536) -> DataFrame:
    """Return each crawl's path from page 1, with a zero-based ``hop`` per page and whether the final page ``loops``.

    ``pages`` has one row per page with ``page_id``, ``url`` and ``next_url``, and is read twice. Nearly every link
    points to the following page, so segments of consecutive pages are first contracted to single nodes;
    ``longest_stretch`` only bounds the window partitions used to find them. The few remaining links are traversed
    by pointer doubling, which takes O(log n) iterations for n links.
    """
    links = materialize(_resolve_link_targets(pages))
    segment_pages = materialize(_with_segments(links, longest_stretch))
    segments = segment_pages.where(col("page_no") == col("tail")).select(
        *_SEGMENT_KEY,
        "target",
        (col("tail").cast("long") - col("head") + 1).alias("length"),
    )
    visited = _traverse_segments(segments)
    last_segments = visited.groupBy("crawl_id").agg(F.max("hop").alias("last_hop"))
    return segment_pages.join(
        join_lookup(visited, last_segments, ["crawl_id"]), _SEGMENT_KEY
    ).select(
        "crawl_id",
        (col("hop") + col("page_no") - col("head")).alias("hop"),
        "page_no",
        "page_id",
        (
            (col("hop") == col("last_hop"))
            & (col("page_no") == col("tail"))
            & col("target").isNotNull()
        ).alias("loops"),
    )


def _resolve_link_targets(pages: DataFrame) -> DataFrame:
    """Resolve each link to the lowest-numbered page with that URL in the same crawl."""
    url_targets = (
        pages.where(col("url").isNotNull())
        .groupBy("crawl_id", col("url").alias("next_url"))
        .agg(F.min("page_no").alias("target"))
    )
    return join_lookup(pages, url_targets, ["crawl_id", "next_url"], "left").select(
        *PAGE_KEY, "page_id", "target"
    )


def _with_segments(links: DataFrame, max_length: int) -> DataFrame:
    """Add the ``head`` and ``tail`` of each page's segment. A path can enter a segment only at its head."""
    page_no = col("page_no").cast("long")
    jump_targets = (
        links.where(col("target") != page_no + 1)
        .select("crawl_id", col("target").alias("page_no"), lit(True).alias("entered"))
        .distinct()
    )
    block_window = Window.partitionBy("crawl_id", "block").orderBy("page_no")
    is_sequential = (lag(page_no).over(block_window) == page_no - 1) & (
        lag("target").over(block_window) == page_no
    )
    continues_segment = (
        coalesce(is_sequential, lit(False)) & col("entered").isNull() & (page_no != 1)
    )
    return (
        links.join(jump_targets, list(PAGE_KEY), "left")
        .withColumn("block", floor(page_no / max_length))
        .withColumn("head", when(~continues_segment, col("page_no")))
        .withColumn("head", F.max("head").over(block_window))
        .withColumn(
            "tail",
            F.max("page_no").over(Window.partitionBy("crawl_id", "block", "head")),
        )
        .drop("block", "entered")
    )


def _traverse_segments(segments: DataFrame) -> DataFrame:
    """Return the segments reachable from page 1, each with the ``hop`` of its head.

    After k iterations, ``target`` is the segment 2**k links ahead and the first 2**k segments of every path have a
    hop. When an iteration reaches no new segment, every path has either ended or completed a cycle.
    """
    state = segments.withColumn("hop", when(col("head") == 1, lit(0).cast("long")))
    state_table = ScratchTable()
    while True:
        target_hops = (
            state.where(col("hop").isNotNull() & col("target").isNotNull())
            .groupBy("crawl_id", col("target").alias("head"))
            .agg(F.min(col("hop") + col("length")).alias("arrival"))
        )
        successors = state.select(
            "crawl_id",
            col("head").alias("target"),
            col("target").alias("next_target"),
            col("length").alias("next_length"),
        )
        state = state_table.replace(
            join_lookup(
                state.join(target_hops, _SEGMENT_KEY, "left"),
                successors,
                ["crawl_id", "target"],
                "left",
            ).select(
                *_SEGMENT_KEY,
                col("next_target").alias("target"),
                (col("length") + col("next_length")).alias("length"),
                coalesce("hop", "arrival").alias("hop"),
                (col("hop").isNull() & col("arrival").isNotNull()).alias("is_new"),
            )
        )
        if state.where("is_new").isEmpty():
            return state.where(col("hop").isNotNull()).select(*_SEGMENT_KEY, "hop")
