"""Skew-tolerant row numbers, running totals and aggregates over preceding rows.

A standard window sends a whole group to one task. Here rows are range partitioned by (group, order), so a skewed
group can span multiple partitions. Windows run within each partition, and a small broadcast table supplies the
aggregates from preceding partitions for its first group. The partitioned data is checkpointed because
recomputing it would resample the ranges and change the partition boundaries.

Sort orders are lists of column names, all ascending with nulls first.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    first,
    from_json,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cardmill.operators.grouping import join_lookup
from cardmill.workspace import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowAggregate:
    """A mergeable aggregate, defined by a window function, a per-partition aggregate and a combine function."""

    value: Column
    running: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> WindowAggregate:
    """Return an aggregate for the sum of preceding values, which is 0 for a group's first row."""
    return WindowAggregate(
        value,
        lambda value, window: zeroifnull(F.sum(value).over(window)),
        lambda value, _: F.sum(value),
        lambda previous, current: zeroifnull(previous) + current,
    )


def preceding_last(value: Column) -> WindowAggregate:
    """Return an aggregate for the last non-null preceding value."""
    return WindowAggregate(
        value,
        lambda value, window: last(value, ignorenulls=True).over(window),
        lambda value, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        lambda previous, current: coalesce(current, previous),
    )


def preceding_first(value: Column) -> WindowAggregate:
    """Return an aggregate for the first non-null preceding value."""
    return WindowAggregate(
        value,
        lambda value, window: first(value, ignorenulls=True).over(window),
        lambda value, sort_key: min_by(value, when(value.isNotNull(), sort_key)),
        lambda previous, current: coalesce(previous, current),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame range partitioned by group and sort order. Create one with ``build_ordered_groups``."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the internal partition ID."""
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows for a subsequent ``look_back``. Partition boundaries stay valid, so no resampling is needed."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def look_back(self, **aggs: WindowAggregate) -> "OrderedGroups":
        """Add one column per aggregate, computed over the preceding rows of each row's group."""
        partition_keys = [*self.group, _SLICE]
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_df = self.sliced.withColumns(
            {name: agg.running(agg.value, window) for name, agg in aggs.items()}
        )
        if self.sliced.rdd.getNumPartitions() <= 1:
            return replace(self, sliced=partial_df)

        joined = join_lookup(partial_df, self._carried(aggs), partition_keys, "left")
        merged_cols = {
            name: agg.combine(col(f"_{name}"), col(name)) for name, agg in aggs.items()
        }
        return replace(
            self, sliced=joined.withColumns(merged_cols).select(partial_df.columns)
        )

    def _carried(self, aggs: Mapping[str, WindowAggregate]) -> DataFrame:
        """Aggregate a group's preceding partitions for each partition that the group continues into.

        Only a partition's first group can start earlier, so both broadcasts hold at most one row per partition.
        """
        first_groups = (
            self.sliced.groupBy(_SLICE)
            .agg(F.min(struct(*self.group)).alias("first"))
            .select("first.*")
        )
        sort_key = struct(*self.order)
        window = (
            Window.partitionBy(*self.group)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return broadcast(
            join_lookup(self.sliced, broadcast(first_groups), self.group, "left_semi")
            .groupBy(*self.group, _SLICE)
            .agg(
                *(
                    agg.of_slice(agg.value, sort_key).alias(name)
                    for name, agg in aggs.items()
                )
            )
            .select(
                *self.group,
                _SLICE,
                (count("*").over(window) > 0).alias("_continues"),
                *(
                    agg.running(col(name), window).alias(f"_{name}")
                    for name, agg in aggs.items()
                ),
            )
            .where("_continues")
        )


def build_ordered_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Range partition and materialize ``df`` for ``look_back``. Rows that tie on ``order_by`` share a partition."""
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        _SLICE, spark_partition_id()
    )
    return OrderedGroups(materialize(partitioned), group_by, order_by)


def with_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], col_name: str
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    counted = build_ordered_groups(df, group_by, order_by).look_back(
        **{col_name: preceding_sum(lit(1))}
    )
    return counted.rows.withColumn(col_name, col(col_name) + 1)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], col_name: str
) -> DataFrame:
    """Add 1-based global row numbers using one distributed sort. Output partitions follow the same order."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        sorted_df.withColumns(
            {_SLICE: spark_partition_id(), col_name: monotonically_increasing_id()}
        )
    )
    # Each partition's row count and maximum ID are enough to offset its IDs to global row numbers.
    partition_stats = indexed.groupBy(_SLICE).agg(count("*"), F.max(col_name)).collect()
    offsets = [0] * max(indexed.rdd.getNumPartitions(), 1)
    n_rows = 0
    for partition_id, size, max_id in sorted(partition_stats):
        n_rows += size
        offsets[partition_id] = n_rows - max_id
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col(_SLICE)]
    return indexed.select(*df.columns, (col(col_name) + offset).alias(col_name))


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a ``rank`` column.

    For ``n`` up to ``windowGroupLimitThreshold``, Spark limits each group to ``n`` rows per task before the shuffle, so
    skew is not a problem. Larger values use range partitioning and require plain column names in ``order_by``.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        )
    else:
        ranked = with_group_row_number(df, group_by, order_by, "rank")
    return ranked.where(col("rank") <= n).withColumn("rank", col("rank").cast("int"))
