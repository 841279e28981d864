"""Aggregations and joins that tolerate heavily skewed keys."""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    log1p,
    signum,
    struct,
    try_divide,
    xxhash64,
)

from cardmill.workspace import materialize

_JOIN_COUNTER = count()


def get_latest_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, followed by any additional aggregates.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_columns = [
        column for column in rows.columns if column not in (*key, *order_by)
    ]
    grouped = rows.groupBy(*key).agg(
        F.max(struct(*order_by, *value_columns)).alias("_latest"), *aggregates
    )
    return grouped.select(*key, "_latest.*", *grouped.columns[len(key) + 1 :])


def deduplicate_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key, partitioned and sorted by that key. Rows with the same key must be identical.

    Spark applies the one-row limit in each task before the shuffle, so duplicates within a task are never shuffled.
    This takes half the time of ``dropDuplicates``, which falls back to a slow aggregation for string columns.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(key[-1]))
    return (
        rows.withColumn("_copy_no", row_number)
        .where(col("_copy_no") == 1)
        .drop("_copy_no")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table using null-safe equality.

    Spark broadcasts a small lookup table. For larger ones, adaptive query execution (AQE) splits skewed partitions,
    but only if both sides come directly from a shuffle and nothing else relies on the join's partitioning. The join
    therefore also compares a uniquely seeded hash of the key, so no adjacent join or aggregation can share its
    partitioning.

    AQE detects skew by size in bytes and may miss large numbers of duplicates, which compress very well. Callers
    that do not need duplicates should drop them first.
    """
    key_aliases = {column: f"_lookup_{column}" for column in key}
    seed = lit(str(next(_JOIN_COUNTER)))
    condition = [xxhash64(seed, *key_aliases) == xxhash64(seed, *key_aliases.values())]
    condition += [
        col(column).eqNullSafe(col(alias)) for column, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def value_bucket(value: Column, width: float = 0.01) -> Column:
    """Return a monotonic bucket index. Buckets have a relative ``width``, so 90 / width cover the 64-bit range."""
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) / width)


def describe_values(
    rows: DataFrame,
    key: Sequence[str],
    value_column: str,
    counts: Mapping[str, Column] | None = None,
    peaks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``n_values``, ``min``, ``max``, ``mean`` and the exact ``median`` of a column per key.

    ``counts`` maps output names to conditions to count, and ``peaks`` maps them to expressions to take the maximum of.
    ``value_column`` must be an integer or decimal column, and the median is returned as an exact decimal. Spark's
    built-in ``median`` collects a group's values in one task. This function instead builds a histogram, rolls it up
    into narrow buckets, and sorts only the distinct values in the bucket that contains the median.
    """
    counts = {
        "n_rows": lit(True),
        "n_values": col(value_column).isNotNull(),
        **(counts or {}),
    }
    peaks = peaks or {}
    agg_funcs = {**dict.fromkeys(counts, F.sum), **dict.fromkeys(peaks, F.max)}
    histogram = materialize(
        rows.groupBy(*key, value_column)
        .agg(
            *(count_if(condition).alias(name) for name, condition in counts.items()),
            *(F.max(expression).alias(name) for name, expression in peaks.items()),
        )
        .withColumn("_band", value_bucket(col(value_column)))
    )
    buckets = histogram.groupBy(*key, "_band").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
        F.min(value_column).alias("min"),
        F.max(value_column).alias("max"),
        F.sum(col(value_column).cast("double") * col("n_values")).alias("_sum"),
    )

    key_window = Window.partitionBy(*key)
    median_buckets = buckets.select(
        *key,
        "_band",
        col("n_values").alias("_in_band"),
        (F.sum("n_values").over(key_window.orderBy("_band")) - col("n_values")).alias(
            "_below"
        ),
        *(
            agg_func(name).over(key_window).alias(name)
            for name, agg_func in agg_funcs.items()
        ),
        F.min("min").over(key_window).alias("min"),
        F.max("max").over(key_window).alias("max"),
        try_divide(
            F.sum("_sum").over(key_window), F.sum("n_values").over(key_window)
        ).alias("mean"),
    ).where(_contains_median(col("_below"), col("_in_band")))

    value_counts = histogram.select(
        *key, "_band", value_column, col("n_values").alias("_copies")
    )
    offset_in_bucket = F.sum("_copies").over(
        Window.partitionBy(*key, "_band").orderBy(value_column)
    ) - col("_copies")
    decimal_value = col(value_column).cast("decimal(30,6)")
    return (
        join_lookup(value_counts, median_buckets, [*key, "_band"])
        .withColumn("_below", col("_below") + offset_in_bucket)
        .where(_contains_median(col("_below"), col("_copies")))
        .groupBy(*key, *agg_funcs, "min", "max", "mean")
        .agg(((F.min(decimal_value) + F.max(decimal_value)) / 2).alias("median"))
    )


def _contains_median(offset: Column, width: Column) -> Column:
    """Check whether the ``width`` sorted values starting at ``offset`` include either of the group's middle values."""
    return col("n_values").between(2 * offset, 2 * (offset + width))
