"""An archive of saved pages, laid out so that a search scans only its destination and category.

Each batch is partitioned by destination and sorted by position in the category tree. A country filter prunes
partitions, even when it comes from a join, and a category filter becomes a few range predicates that prune row groups.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cardmill.operators.categories import (
    NODE_SCHEMA,
    in_subtrees,
    new_branches,
    with_category_no,
)
from cardmill.operators.grouping import join_lookup
from cardmill.operators.search import in_category, ships_to
from cardmill.sources.commits import CommitLog, conform_to_schema, new_folder
from cardmill.sources.schemas import PAGE_KEY, SCHEMAS
from cardmill.sources.stores import BATCH, NO_BATCH, BatchLog, is_new_batch

# Hashing destinations bounds the partition count and gives valid folder names regardless of name length or case.
N_DESTINATION_BUCKETS = 4096


class PageArchive:
    """Stores ``listing_pages`` fetches under ``<path>/pages`` and their category tree under ``<path>/categories``.

    The archive is append-only: batches commit atomically with increasing numbers, and files are never rewritten.
    It expects a single writer. If two writes overlap, one fails with ``FileExistsError`` and adds no pages.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._commits = CommitLog(spark, f"{path}/commits")
        self._tree = BatchLog(spark, f"{path}/categories", NODE_SCHEMA)

    def last_batch(self) -> int:
        """Return the latest committed batch number, or ``NO_BATCH``."""
        return _get_last_batch(self._commits.all())

    def write(self, fetches: DataFrame) -> None:
        """Create a new archive with the fetches as batch 0."""
        if self.last_batch() != NO_BATCH:
            raise FileExistsError(f"{self.path} holds an archive already")
        self.append(fetches, 0)

    def append(self, fetches: DataFrame, batch_no: int) -> None:
        """Append the fetches as ``batch_no``, unless that batch or a later one is already committed.

        Skewed destinations and categories are split across tasks. New categories are committed before the pages, so a
        failure in between leaves only nodes without pages, which a retry reuses.
        """
        records = self._commits.all()
        if not is_new_batch(batch_no, _get_last_batch(records)):
            return
        fetches = conform_to_schema(
            fetches, StructType.fromDDL(SCHEMAS["listing_pages"])
        )
        bucketed = with_category_no(fetches, self._tree_for(fetches)).select(
            "*", _destination_bucket(col("ship_to"))
        )
        rebalanced = bucketed.hint("rebalance", "destination", "category_no")
        sorted_fetches = rebalanced.sortWithinPartitions(
            "destination", "category_no", *PAGE_KEY
        )
        with new_folder(self.spark, f"{self.path}/pages") as folder:
            sorted_fetches.write.partitionBy("destination").parquet(
                f"{self.path}/pages/{folder}"
            )
        self._commits.put(len(records) + 1, {BATCH: batch_no, "folder": folder})

    def categories(self) -> DataFrame:
        """Return the category tree: the initial ``build_category_tree`` nodes plus all later ``new_branches``."""
        return self._tree.read().drop(BATCH)

    def read(
        self,
        country: str | None = None,
        category: str | None = None,
        after: int = NO_BATCH,
    ) -> DataFrame:
        """Read fetches with their ``category_no``, optionally filtered by country and by a category at any level.

        For incremental reads, ``after`` skips all batches up to and including that number.
        """
        fetches = self._under(category, after)
        if country is not None:
            fetches = fetches.where(
                (col("destination") == _destination_bucket(lit(country)))
                & ships_to(country)
            )
        return fetches.drop("destination")

    def shown_to(self, runs: DataFrame, category: str | None = None) -> DataFrame:
        """Join fetches to the given runs, keeping those whose destination matches the run's ``country``.

        Dynamic partition pruning requires a broadcast side, and the runs may be too large to broadcast. Their
        destination buckets, at most ``N_DESTINATION_BUCKETS``, are therefore broadcast and joined first.
        """
        # >= "" matches any non-null string. Spark does not consider IS NOT NULL selective enough to trigger pruning.
        buckets = (
            runs.where(col("country") >= "")
            .select(_destination_bucket(col("country")))
            .distinct()
        )
        fetches = (
            self._under(category)
            .join(broadcast(buckets), "destination", "left_semi")
            .drop("destination")
        )
        return join_lookup(fetches, runs, ["crawl_id"]).where(ships_to(col("country")))

    def _tree_for(self, fetches: DataFrame) -> DataFrame:
        """Add the fetches' missing categories to the tree and return it. Retry if another writer extends it first."""
        while True:
            version = self._tree.last_batch()
            tree = self._tree.read(through=version)
            if (branches := new_branches(tree, fetches)) is None:
                return tree
            self._tree.append(branches.hint("rebalance"), version + 1)

    def _under(self, category: str | None, after: int = NO_BATCH) -> DataFrame:
        schema = f"{SCHEMAS['listing_pages']}, category_no bigint, destination int"
        folders = [
            f"{self.path}/pages/{record['folder']}"
            for record in self._commits.all()
            if record[BATCH] > after
        ]
        # This option lets a single scan cover all batch folders, with destination as the partition column.
        fetches = (
            self.spark.read.schema(schema)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(*folders)
        )
        if category is None:
            return fetches
        return fetches.where(
            in_subtrees(self.categories(), category) & in_category(category)
        )


def _get_last_batch(records: list[dict]) -> int:
    return records[-1][BATCH] if records else NO_BATCH


def _destination_bucket(country: Column) -> Column:
    return (
        pmod(xxhash64(country), lit(N_DESTINATION_BUCKETS))
        .cast("int")
        .alias("destination")
    )
