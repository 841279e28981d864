"""Approximate set similarity join using a fixed-size sketch and sample of each set."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from cardmill.operators.grouping import join_lookup
from cardmill.operators.sequences import top_n_per_group
from cardmill.workspace import scratch_table

SAMPLE_SIZE = 512
SKETCH_BITS = 12
# Members of more sets than this are high-frequency. They are used as join keys only when unavoidable.
HIGH_FREQUENCY_THRESHOLD = 32

# Allow for sampling error: a sample may contain only this fraction of the expected shared members.
_SAMPLE_TOLERANCE = 0.75
_EPSILON = 1e-9


def find_overlapping_sets(
    members: DataFrame, set_column: str, member_column: str, threshold: float = 0.1
) -> DataFrame:
    """Return set pairs ``<set_column>_a < <set_column>_b`` whose estimated Jaccard ``overlap`` meets the threshold.

    The estimate uses theta sketches: it is exact up to 4,096 members, with a standard error below 0.01 beyond that.
    """
    hashed = scratch_table(
        members.select(
            col(set_column).alias("set"), xxhash64(member_column).alias("hash")
        ).distinct()
    )
    sketches = hashed.groupBy("set").agg(theta_sketch_agg("hash", SKETCH_BITS))
    pairs = _select_candidate_pairs(find_shared_members(hashed, threshold), threshold)
    for side in "ab":
        pairs = join_lookup(pairs, sketches.toDF(side, f"sketch_{side}"), [side])
    union = theta_union("sketch_a", "sketch_b", SKETCH_BITS)
    intersection = theta_intersection(theta_intersection("sketch_a", "sketch_b"), union)
    estimates = pairs.select(
        "a", "b", theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
    )
    return estimates.toDF(f"{set_column}_a", f"{set_column}_b", "overlap").where(
        col("overlap") >= threshold
    )


def find_shared_members(hashed: DataFrame, threshold: float) -> DataFrame:
    """Return one row per member on which two potentially similar sets, ``small`` and ``large``, are joined.

    Each set is represented by a bottom-k sample: its members with the smallest hashes. Similar sets share at least
    ``t (|A| + |B|) / (1 + t)`` members, which is at least ``t`` of the larger set and ``2t / (1 + t)`` of the smaller.
    Prefix filtering can therefore skip up to one member fewer than that per set without missing a pair, and it skips
    the most frequent ones.
    """
    sizes = hashed.groupBy("set").agg(count("*").alias("size"))
    samples = top_n_per_group(hashed, ["set"], ["hash"], SAMPLE_SIZE).join(sizes, "set")
    frequencies = samples.groupBy("hash").agg(count("set").alias("n_sets"))
    set_window = Window.partitionBy("set")
    is_high_frequency = col("n_sets") > HIGH_FREQUENCY_THRESHOLD
    ranked = scratch_table(
        join_lookup(samples, frequencies, ["hash"])
        .withColumn(
            "place", row_number().over(set_window.orderBy(desc("n_sets"), "hash"))
        )
        .withColumn("n_widespread", count_if(is_high_frequency).over(set_window))
        .where(col("n_sets") > 1)
    )

    def build_probes(
        side: str, min_shared_fraction: float, blocks: Column
    ) -> DataFrame:
        n_shared = _min_sampled_count(min_shared_fraction * col("size"), col("size"))
        n_skipped = least(ceil(n_shared - _EPSILON) - 1, "n_widespread")
        probe = struct("size", "set", "n_spared").alias(side)
        prefix_members = ranked.withColumn("n_spared", n_skipped).where(
            "place > n_spared"
        )
        return prefix_members.select("hash", explode(blocks).alias("block"), probe)

    # Salt the join key with a block number to spread the pairs for a high-frequency member across many tasks.
    n_blocks = ceil(col("n_sets") / HIGH_FREQUENCY_THRESHOLD)
    small_probes = build_probes(
        "small",
        2 * threshold / (1 + threshold),
        sequence(lit(0).cast("long"), n_blocks - 1),
    )
    large_probes = build_probes(
        "large", threshold, array(pmod(xxhash64("set"), n_blocks))
    )
    is_ordered = struct("small.size", "small.set") < struct("large.size", "large.set")
    size_filter = col("small.size") >= threshold * col("large.size") - _EPSILON
    return (
        small_probes.join(large_probes, ["hash", "block"])
        .where(is_ordered & size_filter)
        .select("small", "large")
    )


def _min_sampled_count(n_members: Column, set_size: Column) -> Column:
    """Return a conservative estimate of how many of a set's given ``n_members`` appear in its sample."""
    return when(set_size <= SAMPLE_SIZE, n_members).otherwise(
        n_members * _SAMPLE_TOLERANCE * SAMPLE_SIZE / set_size
    )


def _select_candidate_pairs(shared_members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``a < b`` with enough shared members to be candidates, assuming all skipped members are shared."""
    small, large = col("small"), col("large")
    n_required = _min_sampled_count(
        threshold * (small["size"] + large["size"]) / (1 + threshold), large["size"]
    )
    n_skipped = greatest(small["n_spared"], large["n_spared"])
    pair = least(small["set"], large["set"]).alias("a"), greatest(
        small["set"], large["set"]
    ).alias("b")
    pair_counts = shared_members.groupBy(
        *pair, (n_required - n_skipped - _EPSILON).alias("n_open")
    ).count()
    return pair_counts.where(col("count") >= col("n_open")).select("a", "b")
