"""Remove price outliers by iterative three-sigma clipping, using exact arithmetic."""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, when
from pyspark.sql.pandas.types import from_arrow_type

from cardmill.functions.money import MONEY_TYPE, to_cents
from cardmill.operators.grouping import join_lookup, value_bucket
from cardmill.workspace import scratch_table

SIGMAS = 3

# Squares of 18-digit amounts overflow any decimal when summed, so amounts are split into two 9-digit halves.
_SPLIT_BASE = 10**9
_STATE_TYPE = pa.struct(
    {
        **dict.fromkeys(("low", "high", "n_start", "n_kept", "n_rounds"), pa.int64()),
        "mean": pa.float64(),
        "settled": pa.bool_(),
    }
)


def clip_outliers(
    prices: DataFrame, key: str, bucket_width: float = 0.0001
) -> DataFrame:
    """For each key, drop prices more than three standard deviations from the mean, repeating until convergence.

    Returns ``n_items``, ``n_kept``, ``n_rounds`` (iterations that dropped a price) and the mean, minimum and maximum
    retained price. Retained prices always form an interval, and an iteration needs only their count, sum and sum of
    squares. Spark pre-aggregates these into narrow price buckets, and one task clips a key's buckets while the bounds
    fall between them. Another pass is needed only when a bound splits a bucket, and covers only unconverged keys.
    Each key has fewer than 90 / ``bucket_width`` buckets, regardless of its number of offers.
    """
    remaining = scratch_table(
        prices.groupBy(key, to_cents(col("price")).alias("cents")).agg(
            count("*").alias("n")
        )
    )
    schema = from_arrow_type(_STATE_TYPE).add(key, prices.schema[key].dataType)
    histogram, all_states = remaining, None
    while True:
        buckets = _aggregate_buckets(remaining, key, bucket_width).groupBy(key)
        state = scratch_table(
            buckets.applyInArrow(lambda group: _clip_buckets(group, key), schema)
        )
        all_states = state if all_states is None else all_states.unionByName(state)
        unconverged = state.where(~col("settled")).select(key, "low", "high")
        if unconverged.isEmpty():
            break
        remaining = join_lookup(histogram, unconverged, [key]).where(
            col("cents").between(col("low"), col("high"))
        )

    def get_final_value(col_name: str) -> Column:
        return F.max(when(col("settled"), col(col_name)))

    return all_states.groupBy(key).agg(
        F.max("n_start").alias("n_items"),
        get_final_value("n_kept").alias("n_kept"),
        F.sum("n_rounds").cast("int").alias("n_rounds"),
        (get_final_value("mean") / 100).alias("mean_price"),
        (get_final_value("low").cast("decimal(18,0)") / 100)
        .cast(MONEY_TYPE)
        .alias("min_price"),
        (get_final_value("high").cast("decimal(18,0)") / 100)
        .cast(MONEY_TYPE)
        .alias("max_price"),
    )


def _aggregate_buckets(histogram: DataFrame, key: str, width: float) -> DataFrame:
    amount = col("cents")
    upper = call_function("div", amount, lit(_SPLIT_BASE))
    lower = amount % _SPLIT_BASE
    terms = {
        "total": amount,
        "upper_squares": upper * upper,
        "cross": upper * lower,
        "lower_squares": lower * lower,
    }
    frequency = col("n").cast("decimal(18,0)")
    return histogram.groupBy(key, value_bucket(amount, width).alias("band")).agg(
        F.min(amount).alias("low"),
        F.max(amount).alias("high"),
        F.sum("n").alias("n"),
        *(
            F.sum(term.cast("decimal(19,0)") * frequency).alias(name)
            for name, term in terms.items()
        ),
    )


def _clip_buckets(group: pa.Table, key: str) -> pa.Table:
    """Clip one key's buckets until the bounds converge or a bound splits a bucket."""
    buckets = group.sort_by("low").to_pydict()
    lows, highs = buckets["low"], buckets["high"]
    square_terms = zip(
        buckets["upper_squares"],
        buckets["cross"],
        buckets["lower_squares"],
        strict=True,
    )
    squares = (
        int(upper) * _SPLIT_BASE**2 + 2 * int(cross) * _SPLIT_BASE + int(lower)
        for upper, cross, lower in square_terms
    )
    prefix_sums = [
        list(accumulate(map(int, values), initial=0))
        for values in (buckets["n"], buckets["total"], squares)
    ]

    low = lows[0]
    high = highs[-1]
    n_rounds = 0
    converged = False
    while not converged:
        start, end = bisect_left(highs, low), bisect_right(lows, high)
        n, total, total_squares = (sums[end] - sums[start] for sums in prefix_sums)
        if lows[start] < low or highs[end - 1] > high:
            break
        # A price x is retained if |n * x - total| <= max_deviation.
        max_deviation = isqrt(SIGMAS**2 * (n * total_squares - total**2))
        low = max(-((max_deviation - total) // n), lows[start])
        high = min((total + max_deviation) // n, highs[end - 1])
        converged = (low, high) == (lows[start], highs[end - 1])
        n_rounds += not converged
    state = pa.array(
        [(low, high, prefix_sums[0][-1], n, n_rounds, total / n, converged)],
        _STATE_TYPE,
    )
    return pa.Table.from_struct_array(state).append_column(key, group[key][:1])
